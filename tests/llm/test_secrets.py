from base64 import b64encode
from hashlib import sha256

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, transform

from strandline.llm import queries
from strandline.llm.forest import Forest, train_random_forest
from strandline.llm.secrets import (
    CONTEXT_CHARS,
    MASK,
    SecretScanner,
    _candidate_with_context,
)
from strandline.llm.starter_findings import starter_findings
from tests.llm.samples import DOCUMENTS, FAKE_TOKEN


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(starter_findings(spark))


def test_secret_scan_handles_edge_cases(spark, corpus, capsys):
    scanned = queries.secret_scan(spark, corpus)
    rows = scanned.collect()
    assert len(rows) == len(DOCUMENTS)
    fingerprints = [
        (row.doc_id, secret.sha256)
        for row in rows
        if row.has_secret
        for secret in row.secrets
    ]
    assert fingerprints == [(104, sha256(FAKE_TOKEN.encode()).hexdigest())]
    scanned.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "UDF"))


def test_redact_masks_only_secrets(scanner, as_documents):
    # All of these credentials are made up for the test.
    secrets = [
        "AKIA" + "Q7ZX4M2PLW9RT3VB",
        "b71f0c9a44e2d6c083",
        FAKE_TOKEN,
        "Zq8vK2mW9xLp",
    ]
    template = (
        "{} opens it, password={} too.\nSee commit 5d41402abc4b2a76b9719d911017c592ae6f3b01 and api_key = '{}'. "
        "Card 4111111111111111, new AbstractRequestHandlerFactory(), token = 'xxxxxxxxxxxxxxxxxxxxxxxx', "
        "INTERNATIONALIZATION and mysql://root:{}@localhost"
    )
    redacted = sorted(
        scanner.redact(
            as_documents([template.format(*secrets), None, "", "plain"])
        ).collect()
    )
    assert [row.text for row in redacted] == [
        template.format(*[MASK] * 4),
        None,
        "",
        "plain",
    ]


def test_redact_masks_password_after_long_key_name(scanner, as_documents):
    # The password is made up for the test.
    templates = [
        "DATABASE_PASSWORD={}",
        "export PRODUCTION_API_TOKEN={}\n",
        'service_account_secret: "{}"',
    ]
    redacted = scanner.redact(
        as_documents([template.format("sunshine2019!") for template in templates])
    ).collect()
    assert [row.text for row in sorted(redacted)] == [
        template.format(MASK) for template in templates
    ]


def test_context_window_spans_adjacent_candidates(scanner, as_documents):
    text = (
        "é="
        + "=".join(f"value{n:03d}" for n in range(14))
        + " und übrigens" * 5
        + " A_RATHER_LONG_NAME=value999"
    )
    classified = scanner._judged(as_documents([text]), lit(0))
    [candidates] = classified.select(
        transform("candidate", _candidate_with_context)
    ).first()
    assert len(candidates) == 16
    for candidate, before, after in candidates:
        left, _, right = text.partition(candidate)
        assert (before, after) == (left[-CONTEXT_CHARS:], right[:CONTEXT_CHARS])


def test_accuracy_on_unseen_findings(spark, scanner):
    findings = starter_findings(spark, 1500, seed=1).selectExpr(
        "CAST(is_secret AS long) AS doc_id",
        "concat(before, candidate, after) AS text",
        "path AS source",
    )
    accuracies = (
        scanner.scan(findings)
        .groupBy("doc_id")
        .agg(expr("avg(int(size(secrets) = doc_id))"))
        .collect()
    )
    assert len(accuracies) == 2 and all(accuracy > 0.97 for _, accuracy in accuracies)


def test_custom_labels_train_scanner_to_ignore_test_files(spark):
    labels = [
        ("tests/a.py", False),
        ("src/a.py", True),
        (None, True),
        ("src/b.py", None),
    ]
    findings = [
        (FAKE_TOKEN, "token=", None, path, label) for path, label in labels * 30
    ]
    schema = (
        "candidate string, before string, after string, path string, is_secret boolean"
    )
    documents = [
        (n, f"token={FAKE_TOKEN}", path)
        for n, path in enumerate(["tests/b.py", "src/c.py"])
    ]
    scanned = SecretScanner.fit(spark.createDataFrame(findings, schema)).scan(
        spark.createDataFrame(documents, "doc_id long, text string, source string")
    )
    assert [len(row.secrets) for row in sorted(scanned.collect())] == [0, 1]


def test_redact_fully_masks_key_blocks_with_headers_and_jwts(scanner, as_documents):
    # The keys and the token are made up for the test.
    body = b64encode(sha256(b"a").digest() + sha256(b"b").digest()[:16]).decode()
    headers = {
        "RSA PRIVATE KEY": "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0F",
        "PGP PRIVATE KEY BLOCK": "",
    }
    secrets = [
        f"-----BEGIN {label}-----\n{header}\n\n{body}\n-----END {label}-----"
        for label, header in headers.items()
    ]
    secrets.append(
        "eyJhbGciOiJIUzI1NiJ9.eyJhIjoxfQ.Zq8vK2mW9xLpT4cYb7Rn1sDf6GhJ3uEo5AiX0wVkMtB"
    )
    redacted = scanner.redact(
        as_documents([f"and then {secret} was sent" for secret in secrets])
    ).collect()
    assert [row.text for row in redacted] == [f"and then {MASK} was sent"] * 3


def test_redact_fully_masks_common_credentials(scanner, as_documents):
    # All of these credentials are made up for the test.
    cases = {
        'password = "{}"': "P@ssw0rd!2024",
        "password={}": "Tr0ub4dor&3.xK9(z",
        "use password={} now": "kXqZrTwPmNvB",
        "password:   {}": "Zq8vK2mW9xLp",
        'accessToken: "{}"': FAKE_TOKEN,
        'clientSecret = "{}"': FAKE_TOKEN[:32],
        'api_key = "{}"': "3f2b8c1e-9a47-4d05-b6e3-7c10a5d9f842",
        "https://docs.example.com/document/d/1Zq8vK2mW9xLpT4cYb7Rn1sDf6GhJ3uEo5AiX0wVkMtB/edit": "",
    }
    redacted = scanner.redact(
        as_documents([template.format(value) for template, value in cases.items()])
    ).collect()
    assert [row.text for row in sorted(redacted)] == [
        template.format(MASK) for template in cases
    ]


def test_compiled_forest_matches_trained_model_probabilities(spark):
    columns = "double(id % 17) AS a", "hash(id) / 1e9 AS b", "double(id % 2) AS c"
    examples = spark.range(600).selectExpr(
        *columns, "double(id % 17 * 1e8 > hash(id) OR id % 6 = 0) AS label"
    )
    model = train_random_forest(examples, "label", n_trees=7, depth=5)
    compiled = expr(Forest.of(spark, model).probability_sql("own"))
    predictions = model.transform(examples.withColumn("b", -col("b"))).withColumn(
        "own", struct("a", "b", "c")
    )
    assert (
        predictions.agg(
            F.max(F.abs(compiled - vector_to_array("probability")[1]))
        ).first()[0]
        < 1e-12
    )
