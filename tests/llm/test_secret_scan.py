"""Tests for secret detection and redaction. All keys, passwords and digests here are synthetic."""

import base64
import hashlib
import random
import string

import pyarrow as pa
import pytest

from poiledger.llm import queries
from poiledger.llm.secret_scan import (
    SECRET_PATTERNS,
    SecretScanner,
    TokenEfficiency,
    find_secrets,
    redact_secrets,
)
from poiledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm import brute_force
from tests.llm.support import (
    ODD_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support.frames import assert_rows_equal, collect_dicts

RANDOM_KEY = "q7Xv2LmZ9pRtK4wYb8NcJ3hD"


@pytest.fixture(scope="module")
def efficiency():
    return TokenEfficiency.from_file(resolve_vocabulary_path(queries.RANK_FILE))


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_report_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    rows = collect_dicts(queries.secret_findings(spark, sample_dir))
    assert len(rows) == len(sample_texts) and any(row["spans"] for row in rows)
    for row in rows:
        expected = brute_force.known_secrets(
            sample_texts[row["doc_id"]], whole_matches=True
        )
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span[0] == kind for span in expected) for kind in SECRET_PATTERNS
        ]
        assert (row["base_sha256"], row["spans"]) == (
            brute_force.sha256(format_spans(expected)),
            format_spans(expected),
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ("🥨 Password: 'abcdef'", 1, 0, 0, "assign:2:19"),
        ("password = abcde", 0, 0, 0, ""),
        (f"my_token={'ab12' * 6}", 1, 0, 1, "assign:3:33,hex:9:33"),
        (f'"API_KEY": "AKIA{"AB12" * 4}"', 1, 1, 0, "assign:1:32,access:12:32"),
        (None, 0, 0, 0, ""),
    ]
    corpus = write_corpus(
        spark,
        tmp_path,
        documents=create_documents_df(spark, [case[0] for case in cases]),
    )
    expected = [
        (doc_id, *counts, brute_force.sha256(spans), spans)
        for doc_id, (_, *counts, spans) in enumerate(cases)
    ]
    assert_rows_equal(queries.secret_findings(spark, corpus), expected)


def test_pattern_detection_matches_brute_force_on_random_input(efficiency):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCD1234",
        "0a1b2c3d4e5f",
    ]
    fragments += ["abc", " ", "🥨", "."]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(3_000)]
    findings = [
        [span for span in spans if span[0] != "random"]
        for spans in SecretScanner(efficiency).scan(pa.array(texts))
    ]
    assert findings == list(map(brute_force.known_secrets, texts))
    assert {span[0] for spans in findings for span in spans} == set(SECRET_PATTERNS)


@pytest.mark.parametrize(
    "letters",
    [string.ascii_letters + "+/", string.ascii_uppercase, string.ascii_lowercase],
)
def test_detects_random_strings_without_known_pattern(efficiency, letters):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(letters + string.digits, k=rng.randint(28, 60)))
        for _ in range(500)
    ]
    findings = SecretScanner(efficiency).scan(
        pa.array([f"🥨 use {key} here" for key in keys])
    )
    assert sum(
        spans == [("random", 6, 6 + len(key))] for key, spans in zip(keys, findings)
    ) >= 0.95 * len(keys)


def test_ignores_digests_identifiers_and_long_words(efficiency):
    digest = hashlib.sha256(b"made up")
    texts = [
        digest.hexdigest().upper(),
        f'integrity="sha256-{base64.b64encode(digest.digest()).decode()}"',
        "/orders/3f2b8c1e-7a94-4d06-b5e3-91c0de7a42f8/items",
        "01HZX3K9QW7M2V5T8RJ4N6BCDE",
        "AbstractSingletonProxyFactoryBean MAX_RETRY_COUNT_PER_HOST_V2 usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft 12345678901234567890123 ==================== backup-2024-09-05T103000Z",
    ]
    assert SecretScanner(efficiency).scan(pa.array(texts)) == [[]] * len(texts)


def test_handles_edge_case_rows(spark, efficiency):
    long_text = random_text(1, 120_000)
    rows = [
        *enumerate(ODD_TEXTS),
        (None, f"{long_text} {RANDOM_KEY}"),
        *[(20, "é secret=" + "ab12" * 6)] * 2,
    ]
    findings = collect_dicts(
        find_secrets(
            with_clashing_columns(create_documents_df(spark, rows)), efficiency
        )
    )
    expected = [(doc_id, "") for doc_id in range(len(ODD_TEXTS))]
    expected += [
        (None, f"random:{len(long_text) + 1}:{len(long_text) + 25}"),
        *[(20, "assign:9:33,hex:9:33")] * 2,
    ]
    assert_rows_equal(
        [
            (row["doc_id"], format_spans(span.values() for span in row["secrets"]))
            for row in findings
        ],
        expected,
    )


def test_redaction_masks_each_secret_once(spark, efficiency):
    input_df = with_clashing_columns(
        create_documents_df(
            spark, [f"🥨 token: '{'ab12' * 6}' or {RANDOM_KEY}.", "plain", None]
        )
    )
    redacted_df = redact_secrets(input_df, efficiency, "#")
    assert_rows_equal(
        redacted_df.select("text"), [("🥨 token: '#' or #.",), ("plain",), (None,)]
    )
    assert_columns_preserved(redacted_df, input_df)


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert_rows_equal(queries.secret_findings(spark, empty_corpus), [])
