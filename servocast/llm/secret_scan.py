"""Detect and redact credentials using only built-in Spark functions.

A high-recall regex extracts candidates, and a random forest filters out false positives such as hashes,
ids, placeholders and plain words. The forest is trained on labelled findings and compiled to a SQL
expression, so scanning needs neither Python nor a model on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servocast.functions.arrays import bind_once
from servocast.llm.shuffles import materialise
from servocast.operators.execution import evaluate_once

REDACTED = "<SECRET>"
CONTEXT_CHARS = 48

# Patterns for candidate secrets. A short lookbehind precedes each long one to reject most positions cheaply.
_CANDIDATE_PATTERNS = {
    "private key": (
        r"-----BEGIN[A-Z ]{1,20}PRIVATE KEY[A-Z ]{0,10}-----(?s:.*?)(?:-----END[A-Z ]{1,40}-----|(?=-----BEGIN)|\z)"
    ),
    "password of a URL": r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]{4,}+(?=@)",
    "quoted value": r"""(?<=[=:>(,\s]["'])[^\s"']{6,}+""",
    "content of an element": r"(?<=>)[^\s<>]{6,}+(?=</)",
    "assigned value": (
        r"(?<=[=:]|[=: \t][ \t])(?<=[=:][ \t]{0,16})(?!//)"
        r"""(?>[^\s"',;:=&]{5,}[^\s"',;:=&.])(?:==?(?![^\s"',;]))?(?! ?[=:])"""
    ),
    "word after the word password": (
        r"""(?<=[dstDST] )(?<=(?i:password|passwort|password is|passwort ist) )(?>[^\s"',;:=]{5,}[^\s"',;:=.])"""
    ),
    "long token with a digit or an inner capital": (
        r"""(?<![\w+/.-])(?=[\w+/.-]{16})(?=.[a-z_+/.-]*+[A-Z0-9])(?>[\w+/.-]{15,}[\w+/-])(?:==?(?![^\s"',;]))?"""
    ),
}
CANDIDATE_PATTERN = "|".join(_CANDIDATE_PATTERNS.values())

# Provider-specific credential prefixes and formats.
_PROVIDER_TOKEN = (
    r"\b(?:A[KS]IA[A-Z0-9]{16}\b|gh[pousr]_\w{30}|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-[\w-]{32}|AIza[\w-]{35}"
    r"|(?:npm|hf|shpat|dop_v1|whsec)_\w{30}|pypi-AgE|GOCSPX-|ya29\.[\w-]{20}|SG\.[\w-]{20}|eyJ[\w-]{8,512}\.eyJ"
    r"|hooks\.slack\.com/services/\w+/\w+/\w{20})|PRIVATE KEY"
)
# Keywords that mark the following value as a credential or as benign. Short keywords must be whole words.
_SECRET_NAME = (
    r"(?:pass(?:word|wd|phrase|wort)|kennwort|mot de passe|contraseña|identified by|secret|token|credentials?"
    r"|(?<![a-z])(?:pass|pwd|(?:api|access|secret|private)?key|bearer|basic|auth|authorization))"
    r"(?:[_.-](?:base|prod|production|live|staging|dev)|[\W_]{1,4}value|_?\d)?(?: ist?)?\W{0,24}$"
    r"|(?:://|curl .*(?:-u|--user) )[^\s:/]*:$"
)
_BENIGN_NAME = (
    r"(?:commit|sha\d*|md5|hash|checksum|digest|etag|uuid|[\W_]id|version|build|revision|order"
    r"|(?:public|primary|foreign|sort|partition|cache|idempotency).?key|(?:page|continuation).?token)\W{0,24}$"
)
# Characters that directly precede a literal in code or configuration, as opposed to a mention in prose.
_LITERAL_PREFIX = r"""[=:"'>]\z"""
# Indirect references to a credential: variables, templates, function calls and file paths.
_REFERENCE = r"^[$%<{\[*]|[(\[]|^[~.]?/[\w.-]+/[\w./-]*\.\w+$"
_PLAIN_WORD = r"^\p{Lu}?[\p{Ll}-]++[!?)]?$"
_EXAMPLE_MARKER = r"\b(?:example|sample|dummy|fake|placeholder|replace)\b(?![.@]\w)"
_SENSITIVE_PATH = r"\.env|config|secret|credential|deploy|prod"
_SAMPLE_PATH = r"test|example|sample|fixture|mock|docs?/|\.lock"

# Common words in placeholders and identifiers.
DICTIONARY = tuple(
    """access account action add admin api app application auth base basic bearer build cache change class
    client code config connection content context controller create data default define delete dummy enter env
    environ error event example exception factory false field file format from function get handler header here
    host http index input insert item key length list load local manager message method missing model module
    name none null number object option pass password path placeholder process read redacted replace request
    required resource response return sample secret server service session set setting source string test text
    the this time todo token true type undefined unknown update url user value variable version with word xxx
    your""".split()
)


def _extract_features(
    finding: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build the feature array from a candidate's ``value``, its ``before`` and ``after`` context and its path."""
    value = finding["value"]
    after = F.lower(finding["after"])
    path = F.lower(path)
    before = F.lower(F.regexp_replace(finding["before"], "(?<=[a-z])(?=[A-Z])", "_"))
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    transitions = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
    features = (
        length,
        transitions / length,
        F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        match_ratio("[0-9]"),
        match_ratio(
            "(?i)" + "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
        ),
        value.rlike(_PROVIDER_TOKEN) & ~value.rlike("(?i)example|x{8}"),
        value.rlike(_REFERENCE),
        value.rlike(_PLAIN_WORD),
        F.coalesce(
            path.rlike(_SENSITIVE_PATH).cast("int")
            - path.rlike(_SAMPLE_PATH).cast("int"),
            F.lit(0),
        ),
        before.rlike(_SECRET_NAME),
        before.rlike(_BENIGN_NAME),
        before.rlike(_LITERAL_PREFIX),
        F.concat_ws(" ", before, after).rlike(_EXAMPLE_MARKER),
    )
    return F.array(*[feature.cast("double") for feature in features])


def _tree_as_sql(lines: Iterator[str]) -> str:
    """Convert a tree's depth-first ``toDebugString`` lines to nested SQL conditionals on the feature array ``x``."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\d)", line):
        return leaf[1]
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_as_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_as_sql(lines)})"


@dataclass(frozen=True)
class SecretScanner:
    """A random forest secret classifier, with each tree stored as a SQL expression that returns 1 for a secret.

    Texts are scanned in full; null or empty text has no findings. Rows are scanned independently, even with
    null or duplicate ids. ``path`` names the column holding each text's source; that column may be null or
    missing. Empty input returns no rows.
    """

    trees: tuple[str, ...]
    dictionary: tuple[str, ...] = DICTIONARY
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = 50_000,
        num_trees: int = 21,
        max_depth: int = 8,
        dictionary: Sequence[str] = DICTIONARY,
    ) -> SecretScanner:
        """Train on at most ``max_findings`` rows of ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

        Rows with a null value or label are dropped, and other nulls are treated as empty strings.
        """
        labelled_df = findings.dropna(subset=["value", "is_secret"]).fillna(
            "", ["path", "before", "after"]
        )
        sampled_df = labelled_df.orderBy(
            F.xxhash64("path", "before", "value", "after"), "is_secret"
        ).limit(max_findings)
        before = F.right("before", F.lit(CONTEXT_CHARS))
        after = F.left("after", F.lit(CONTEXT_CHARS))
        features = _extract_features(
            F.struct(before.alias("before"), "value", after.alias("after")),
            F.col("path"),
            dictionary,
        )
        train_df = materialise(
            sampled_df.select(
                features.alias("features"),
                F.col("is_secret").cast("double").alias("label"),
            )
        )
        if train_df.isEmpty():
            raise ValueError("there are no labelled findings to train on")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.5",
            seed=1,
        )
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector(F.col("features")))
        )
        return cls(
            tuple(
                _tree_as_sql(iter(tree.toDebugString.splitlines()[1:]))
                for tree in model.trees
            ),
            tuple(dictionary),
        )

    def _judged(self, docs: DataFrame, path: str) -> DataFrame:
        """Return each input ``row`` with its candidate ``values``, their ``scores`` and surrounding text ``gaps``."""
        path_col = docs[path] if path in docs.columns else F.lit(None)
        df = docs.select(
            F.col("text").cast("string"),
            path_col.cast("string").alias("path"),
            F.struct("*").alias("row"),
        )
        df = evaluate_once(
            df, values=F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
        )
        df = evaluate_once(
            df, gaps=F.when(F.size("values") > 0, F.split("text", CANDIDATE_PATTERN))
        )

        def add_context(value: Column, index: Column) -> Column:
            before = F.right(
                F.concat_ws("", F.get("values", index - 1), F.get("gaps", index)),
                F.lit(CONTEXT_CHARS),
            )
            after = F.left(F.get("gaps", index + 1), F.lit(CONTEXT_CHARS))
            return F.struct(
                before.alias("before"), value.alias("value"), after.alias("after")
            )

        features = F.transform(
            F.transform("values", add_context),
            lambda finding: _extract_features(finding, F.col("path"), self.dictionary),
        )
        scores = F.expr(
            f"transform(features, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )
        return evaluate_once(df.withColumn("features", features), scores=scores)

    def find(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return one row per secret with ``doc_id``, ``start``, ``length``, ``score`` and ``secret_sha256``.

        ``start`` and ``length`` are in characters. The digest allows grouping identical secrets without copying
        them into another table. Duplicate rows are reported once, and other input columns are ignored.
        """

        def build_candidate_struct(value: Column, index: Column) -> Column:
            return F.struct(
                index.alias("place"),
                F.length(F.get("gaps", index)).alias("gap"),
                F.length(value).cast("long").alias("length"),
                F.get("scores", index).alias("score"),
                F.sha2(value, 256).alias("secret_sha256"),
            )

        candidates = (
            self._judged(docs, path)
            .filter(F.array_max("scores") >= self.threshold)
            .select(
                "row.doc_id",
                F.xxhash64("text", "path").alias("text"),
                F.transform("values", build_candidate_struct).alias("all"),
            )
            .select("doc_id", "text", F.inline("all"))
            .distinct()
        )
        end_offset = F.sum(F.col("gap") + F.col("length")).over(
            Window.partitionBy("doc_id", "text").orderBy("place")
        )
        return (
            candidates.withColumn("start", end_offset - F.col("length"))
            .filter(F.col("score") >= self.threshold)
            .select("doc_id", "start", "length", "score", "secret_sha256")
        )

    def redact(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Redact secrets in ``text`` and update ``n_chars`` if present, preserving all rows and columns."""

        def redact_segment(gap: Column, index: Column) -> Column:
            value = F.when(
                F.get("scores", index) >= self.threshold, REDACTED
            ).otherwise(F.get("values", index))
            return F.concat_ws("", gap, value)

        def replace_text(text: Column) -> Column:
            row = F.col("row").withField("text", text)
            if "n_chars" not in docs.columns:
                return row
            return row.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )

        redacted_row = bind_once(
            F.concat_ws("", F.transform("gaps", redact_segment)), replace_text
        )
        row = F.when(F.array_max("scores") >= self.threshold, redacted_row).otherwise(
            F.col("row")
        )
        return self._judged(docs, path).select(F.inline(F.array(row)))
