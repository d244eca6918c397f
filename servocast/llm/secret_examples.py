"""Synthetic labelled findings for bootstrapping a secret scanner until reviewed findings are available.

Every value is generated from a hash of its row number; none is a real credential.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servocast.llm.secret_scan import DICTIONARY, REDACTED

# Value templates. `hex:16-40` expands to 16 to 40 random characters from that alphabet, `word` to a dictionary word.
_PROVIDER_TOKEN_TEMPLATES = (
    "AKIA`upper:16`",
    "ASIA`capitals:16`",
    "ghp_`alnum:36`",
    "glpat-`alnum:20`",
    "xoxb-`digits:12`-`alnum:24`",
    "sk_live_`alnum:24`",
    "sk-`alnum:48`",
    "AIza`alnum:35`",
    "eyJ`alnum:17`.eyJ`alnum:30-60`.`alnum:43`",
    "-----BEGIN PRIVATE KEY-----\n`base64:64`\n`base64:64`\n-----END PRIVATE KEY-----",
)
_RANDOM_TEMPLATES = (
    "`hex:16-64`",
    "`hex:32-40`",
    "`alnum:16-48`",
    "`upper:16-32`",
    "`base64:20-60`=",
    "`hex:8`-`hex:4`-`hex:4`-`hex:4`-`hex:12`",
)
_PASSWORD_TEMPLATES = (
    "`alnum:8-16`",
    "`hex:8-20`",
    "`letters:5-9``digits:2-4`",
    "`capitals:1``letters:4-8``digits:1-4`!",
    "`alnum:3-8`#`alnum:3-8`",
)
_PLAIN_WORD_TEMPLATES = (
    "`letters:6-14`",
    "`capitals:1``letters:5-13`",
    "`letters:3-8`-`letters:4-9`",
)
_PLACEHOLDER_TEMPLATES = (
    "changeme",
    "your_`word`_here",
    "YOUR_API_KEY",
    "${`word`_`word`}",
    "$`capitals:6-12`",
    "<`word`-`word`>",
    REDACTED,
    "{{`word`}}",
    "xxxxxxxxxxxxxxxx",
    "********",
    "000000000000",
    "os.environ[",
    "get_`word`()",
    "`word`.`word`_`word`",
    "`word`",
    "`Word`",
    "`word``word`",
    "AKIA`upper:9`EXAMPLE",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
    "/`letters:3-5`/`word`/`letters:4-8``digits:1`.pem",
    "`letters:4`.`word``Word`",
)
_BENIGN_TEMPLATES = (
    "`digits:13-19`",
    "`capitals:16-30`",
    "`letters:6-24`",
    "`Word``Word``Word``Word`",
    "`word`_`word`_`digits:1-4`",
    "`word`/`word`/`word``digits:1-3`.html",
    "`digits:1`.`digits:2`.`digits:1-3`-`word`",
    "`letters:4-9`.`Word``letters:9`",
    "`letters:3-8`.`digits:2`@`letters:5`.org",
    "20`digits:2`-0`digits:1`-1`digits:1`T0`digits:1`",
)

# Context for a value: preceding text, following text and source path.
_SECRET_PREFIXES = (
    "password=",
    "DB_PASSWORD=",
    'passwd: "',
    "pwd=",
    'token = "',
    "access_token=",
    "api_key: ",
    '"client_secret": "',
    "export SECRET_KEY='",
    "Authorization: Bearer ",
    "postgres://app:",
    "the key is ",
    "--password ",
)
_BENIGN_PREFIXES = (
    "commit ",
    "sha256: ",
    "md5=",
    'checksum = "',
    "request_id=",
    '"uuid": "',
    "ETag: ",
    "build ",
    "public_key = ",
    "pageToken=",
    'cache_key: "',
)
_PROSE_PREFIXES = ("the password is ", "a password ", "Secret: ", "the key: ")
_NEUTRAL_PREFIXES = ("", "and then ", "see ", "it was.\n", "name: ", 'value="', "| ")
_NEUTRAL_SUFFIXES = ("", "\n", '"\n', " and more", ", which")
_EXAMPLE_SUFFIXES = (
    '" # dummy value',
    " (example only)",
    " // replace this",
    " is a fake",
)
_PATHS = (
    "",
    "web",
    "forum",
    "src/app.py",
    ".env",
    "deploy/config.yml",
    "docs/setup.md",
    "tests/data.json",
)
_SAMPLE_PATHS = ("tests/test_login.py", "examples/quickstart.md", "fixtures/users.json")

# Each case is (is_secret, value templates, prefixes, suffixes, paths).
_CASES = (
    (
        True,
        _PROVIDER_TOKEN_TEMPLATES,
        _SECRET_PREFIXES + _BENIGN_PREFIXES + 3 * _NEUTRAL_PREFIXES,
        _NEUTRAL_SUFFIXES,
        _PATHS,
    ),
    (True, _RANDOM_TEMPLATES, _SECRET_PREFIXES, _NEUTRAL_SUFFIXES, _PATHS),
    (
        True,
        _RANDOM_TEMPLATES + _PASSWORD_TEMPLATES,
        _SECRET_PREFIXES,
        _NEUTRAL_SUFFIXES + _EXAMPLE_SUFFIXES[:1],
        _PATHS[:6],
    ),
    (
        True,
        _PASSWORD_TEMPLATES + _PLAIN_WORD_TEMPLATES[:2],
        _SECRET_PREFIXES[:4],
        _NEUTRAL_SUFFIXES,
        _PATHS[:6],
    ),
    (
        False,
        _RANDOM_TEMPLATES,
        _BENIGN_PREFIXES + _NEUTRAL_PREFIXES,
        _NEUTRAL_SUFFIXES,
        _PATHS,
    ),
    (
        False,
        _PLACEHOLDER_TEMPLATES,
        _SECRET_PREFIXES + _NEUTRAL_PREFIXES[:3],
        _NEUTRAL_SUFFIXES,
        _PATHS,
    ),
    (
        False,
        _BENIGN_TEMPLATES + _PASSWORD_TEMPLATES,
        _BENIGN_PREFIXES + 3 * _NEUTRAL_PREFIXES,
        _NEUTRAL_SUFFIXES,
        _PATHS,
    ),
    (
        False,
        _PLAIN_WORD_TEMPLATES,
        _PROSE_PREFIXES + _NEUTRAL_PREFIXES[4:6],
        _NEUTRAL_SUFFIXES,
        _PATHS,
    ),
    (
        False,
        _RANDOM_TEMPLATES + _PASSWORD_TEMPLATES + _PLACEHOLDER_TEMPLATES,
        _SECRET_PREFIXES,
        _EXAMPLE_SUFFIXES,
        _SAMPLE_PATHS,
    ),
)

# SQL expressions that derive each alphabet's characters from a long random hex or Base64 string.
_ALPHABETS = {
    "hex": "{hex}",
    "digits": "regexp_replace({hex}, '[a-f]', '')",
    "base64": "regexp_replace({base64}, '[^A-Za-z0-9+/]', '')",
    "alnum": "regexp_replace({base64}, '[^A-Za-z0-9]', '')",
    "upper": "upper(regexp_replace({base64}, '[^A-Za-z0-9]', ''))",
    "capitals": "upper(regexp_replace({base64}, '[^A-Za-z]', ''))",
    "letters": "lower(regexp_replace({base64}, '[^A-Za-z]', ''))",
}


def _random_index_sql(count: int, salt: str) -> str:
    return f"int(pmod(xxhash64(id, '{salt}'), {count}))"


def _random_choice(options: Sequence[str], salt: str) -> Column:
    return F.split(F.lit("\t".join(options)), "\t")[
        F.expr(_random_index_sql(len(options), salt))
    ]


def _field_sql(field: str, salt: str) -> str:
    if field.lower() == "word":
        word = f"words[{_random_index_sql(len(DICTIONARY), salt)}]"
        return word if field == "word" else f"initcap({word})"
    alphabet, *lengths = re.split("[:-]", field)
    min_length = int(lengths[0])
    max_length = int(lengths[-1])
    hash_sql = f"sha2(concat(id, '/{salt}'), 512)"
    chars_sql = _ALPHABETS[alphabet].format(
        hex=hash_sql, base64=f"base64(unhex({hash_sql}))"
    )
    return f"left({chars_sql}, {min_length} + {_random_index_sql(max_length - min_length + 1, salt)})"


def _value_sql(shape: str) -> str:
    parts = (
        _field_sql(part, str(index)) if index % 2 else f"'{part}'"
        for index, part in enumerate(shape.split("`"))
    )
    return f"concat({', '.join(parts)})".replace("${", "$', '{")


def generate_synthetic_findings(
    spark: SparkSession, rows_per_case: int = 600
) -> DataFrame:
    """Generate deterministic rows of ``path``, ``before``, ``value``, ``after`` and ``is_secret``."""

    def select_by_case(columns: Sequence[Column]) -> Column:
        return F.array(*columns)[(F.col("id") % len(_CASES)).cast("int")]

    labels, *choices = zip(*_CASES)
    sampled_columns = {
        name: select_by_case(
            [_random_choice(options, name) for options in options_by_case]
        )
        for name, options_by_case in zip(("shape", "before", "after", "path"), choices)
    }
    templates = sorted({template for options in choices[0] for template in options})
    value_expr = f"elt(int(array_position(shapes, shape)), {', '.join(map(_value_sql, templates))})"
    return (
        spark.range(rows_per_case * len(_CASES), numPartitions=1)
        .withColumns(
            {
                **sampled_columns,
                "words": F.split(F.lit(" ".join(DICTIONARY)), " "),
                "shapes": F.lit(templates),
            }
        )
        .select(
            "path",
            "before",
            F.expr(value_expr).alias("value"),
            "after",
            select_by_case(list(map(F.lit, labels))).alias("is_secret"),
        )
    )
