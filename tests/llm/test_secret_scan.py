"""Tests that the secret scanner detects credentials and ignores similar non-secrets. All values are synthetic."""

import hashlib
import re

import pytest

from servocast.llm import plans
from servocast.llm.secret_examples import generate_synthetic_findings
from servocast.llm.secret_scan import REDACTED, SecretScanner
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    uses_python_udf,
    get_sample_dir,
    read_sample_table,
    table,
    collect_sorted_tuples,
)

HEX = hashlib.sha256(b"made up").hexdigest()
ACCESS_KEY = "AKIA" + HEX[:16].upper()
KEY_BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{HEX}\n-----END RSA PRIVATE KEY-----"
PASSWORD = "Vq9zL#p2xKe"
PASSWORD_TEMPLATES = [
    'password   =   "{}"',
    "'password' => '{}',",
    "<password>{}</password>",
    "login --password {} db",
    "my password is {}.",
    "define('DB_PASSWORD', '{}');",
    'user.setPassword("{}")',
    "Passwort:\t{}",
    "redis://:{}@cache",
    '<add key="ApiKey" value="{}"/>',
    "curl -u admin:{} example.org",
    "CREATE USER app IDENTIFIED BY '{}';",
]

SECRETS = {
    f"config: password={HEX[:18]} here": HEX[:18],
    f'é token = "{HEX[:40]}"': HEX[:40],
    f"use {ACCESS_KEY}.": ACCESS_KEY,
    f"Authorization: Bearer {HEX[8:48]}": HEX[8:48],
    "mysql://root:k3Vq9zLp2x@db/main": "k3Vq9zLp2x",
    f"key:\n{KEY_BLOCK}\nend": KEY_BLOCK,
    f"SECRET_KEY_BASE={HEX}": HEX,
    f"use shpat_{HEX[:32]} now": f"shpat_{HEX[:32]}",
    **{template.format(PASSWORD): PASSWORD for template in PASSWORD_TEMPLATES},
}
NON_SECRETS = [
    f"fixed in commit {HEX[:40]}",
    f"sha256: {HEX}",
    "password=${DB_PASSWORD}",
    'api_key = "your_api_key_here"',
    f"password={REDACTED}",
    "card 4000123412341234 of AbstractConnectionFactory DONAUDAMPFSCHIFFFAHRT",
    "https://example.org/docs/version2/index.html",
    "Turkey: 2019-2023, hotkey: Ctrl+Shift+F5",
    f"next_page_token: {HEX[:24]}",
    "The password is incorrect. Secret: Ingredients of a password manager",
    "private_key: /etc/ssl/server2.pem",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(generate_synthetic_findings(spark))


def test_finds_secret_spans_without_false_positives(spark, scanner):
    texts = [*SECRETS, *NON_SECRETS, "\n".join([*NON_SECRETS, *SECRETS]), None, ""]
    findings_df = scanner.find(
        make_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    )
    rows = collect_sorted_tuples(findings_df)
    assert [
        texts[doc_id][start : start + length] for doc_id, start, length, *_ in rows
    ] == [*SECRETS.values()] * 2
    assert rows[0][-1] == hashlib.sha256(
        HEX[:18].encode()
    ).hexdigest() and not uses_python_udf(findings_df)


def test_redaction_replaces_only_secrets(spark, scanner):
    long_text = f"{generate_random_text(1, 50_000)} {'a.' * 50_000} {'0' * 50_000}"
    unchanged_rows = [(None, NON_SECRETS[0]), (1, None), (2, ""), (2, "")]
    input_rows = [
        *unchanged_rows,
        (3, f"{long_text} {ACCESS_KEY} commit {HEX[:40]} pwd={HEX[:20]}"),
    ]
    expected_rows = [
        *unchanged_rows,
        (3, f"{long_text} {REDACTED} commit {HEX[:40]} pwd={REDACTED}"),
    ]
    assert collect_sorted_tuples(
        scanner.redact(make_documents_df(spark, input_rows))
    ) == collect_sorted_tuples(make_documents_df(spark, expected_rows))
    assert scanner.find(table(spark, [])).collect() == []


def test_scanner_learns_file_path_feature_from_custom_findings(spark):
    values = [hashlib.sha256(bytes([i])).hexdigest()[:24] for i in range(100)]
    rows = [
        (path, "token=", value, None, path == "app.env")
        for value in values
        for path in ("app.env", "tests/app.py")
    ]
    training_df = table(
        spark,
        [*rows, (None,) * 5],
        "path string, before string, value string, after string, is_secret boolean",
    )
    docs_df = table(
        spark,
        [(1, f"token={HEX[:24]}", "prod.env"), (2, f"token={HEX[:24]}", "tests/db.py")],
        "doc_id long, text string, file string",
    )
    assert collect_sorted_tuples(
        SecretScanner.fit(training_df).find(docs_df, path="file"), "doc_id"
    ) == [(1,)]


def test_query_finds_all_sample_credentials_without_false_positives(spark):
    credential_pattern = re.compile(
        r'AKIA[A-Z0-9]{16}|(?<=password=)[0-9a-f]{18}|(?<=token = ")[0-9a-f]{40}',
        re.IGNORECASE,
    )
    expected = [
        (row["doc_id"], match.start())
        for row in read_sample_table("documents", "sf0.1")
        for match in credential_pattern.finditer(row["text"])
    ]
    findings_df = plans.secret_findings(spark, get_sample_dir("sf0.1"))
    assert collect_sorted_tuples(findings_df, "doc_id", "start") == sorted(expected)
