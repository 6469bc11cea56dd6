"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from morrowcast.llm import queries
from morrowcast.llm.pii import RECOGNISERS, find_spans, redact_documents
from tests.llm.corpus import EDGE_CASE_ROWS, count_rows, documents, table

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def collect_pii_spans(spark, texts) -> list:
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", find_spans(col("text")))
        .collect()
    )
    return [spans for _, spans in sorted(rows)]


def test_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()_a😀\n",
        "1",
        "255",
        "256",
        "0000000000007",
        "a@b.c",
        "1.2.3.4",
        CARD,
        "+1 (316) 555-0121",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in queries.CONTACT_KINDS
        ] == reference_pii_spans(text), text


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        f"x {CARD}": [("card", 0.8)],
        f"Visa: {CARD}": [("card", 1.0)],
        f"{CARD} is the order": [("card", 0.6)],
        f"card{' ' * 50}{CARD} discard": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        f"to {IBAN}.": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "part 078-05-1120": [],
        "SSN 078-05-1120": [("ssn", 0.6)],
        "SSN 666-05-1120": [],
        "routing 123456780": [("routing", 0.6)],
        "routing 123456789": [],
    }
    assert [
        [(s.kind, s.score) for s in spans]
        for spans in collect_pii_spans(spark, expected)
    ] == list(expected.values())


def test_scales_to_long_repetitive_text_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a@" + "b." * 100_000 + "c",
        "é a@b.co " * 30_000,
    ]
    spans_per_text = collect_pii_spans(spark, texts)
    assert [len(spans) for spans in spans_per_text] == [
        0,
        0,
        0,
        1,
        30_000,
    ] and spans_per_text[-1][-1].end == len(texts[-1]) - 1
    assert (
        redact_documents(documents(spark, [(1, texts[-1])])).first().text
        == "é <EMAIL> " * 30_000
    )


def test_redaction_replaces_spans_and_preserves_other_data(spark):
    redactions = {
        f"😀 a@b.co\ufeff and {CARD}, from 10.0.0.1": "😀 <EMAIL>\ufeff and <CARD>, from <IP>",
        "root@10.0.0.1 +1 316 555 0121": "<EMAIL> <PHONE>",
        f"{CARD}@shop.example!": "<CARD>!",
    }
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *enumerate(redactions)]).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    redacted_df = redact_documents(docs_df)
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and redacted_df.first()["odd.name"] == "my odd.name"
    )
    expected = [
        *((*row, -1) for row in EDGE_CASE_ROWS),
        *((i, text, len(text)) for i, text in enumerate(redactions.values())),
    ]
    assert sorted(
        count_rows(redacted_df, "doc_id", "text", "n_chars").elements(), key=str
    ) == sorted(expected, key=str)
    assert redact_documents(docs_df.limit(0)).count() == 0
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_personal_data_spans_query_returns_counts_and_digests(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(docs["doc_id"])
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        spans = reference_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.CONTACT_KINDS
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            sha256(serialized.encode()).hexdigest(),
        )
        assert rows_by_id[doc_id].spans.startswith(serialized)


def test_iban_span_excludes_trailing_code_or_amount(spark):
    # Synthetic accounts with valid check digits.
    accounts = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "NO93 8601 1117 947",
    ]
    suffixes = ["", " BIC", " EUR 20", " 2024", " A note"]
    rows = [
        (f"to {account}{suffix}", f"to <IBAN>{suffix}")
        for account in accounts
        for suffix in suffixes
    ]
    iban_recognisers = [
        recogniser for recogniser in RECOGNISERS if recogniser.kind == "iban"
    ]
    results = redact_documents(
        table(spark, rows, "text string, expected string"), iban_recognisers
    ).collect()
    assert [row.text for row in results] == [row.expected for row in results]


def test_high_entropy_string_is_redacted_only_near_context_keyword(spark, data_dir):
    # Dummy key, not a real credential.
    key = "0f1e2d3c4b5a69788796a5b4c3d2e1f0a1b2c3d4"
    secret_texts = [
        f'token = "{key}"',
        f"API_KEY={key.upper()}",
        f"version 2 password: {key}==",
        f"Bearer {key[:20]}",
    ]
    benign_texts = [
        f"commit {key}",
        f'token = "{"x0" * 20}"',
        "the key to internationalisation-and-localisation",
    ]
    results = (
        redact_documents(documents(spark, enumerate(secret_texts + benign_texts)))
        .orderBy("doc_id")
        .collect()
    )
    redacted_texts = [
        'token = "<SECRET>"',
        "API_KEY=<SECRET>",
        "version 2 password: <SECRET>",
        "Bearer <SECRET>",
    ]
    assert [row.text for row in results] == redacted_texts + benign_texts
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    has_token = col("text").rlike(r'(?i)token = "\w{20}')
    assert (
        docs_df.where(has_token).count()
        > 0
        == redact_documents(docs_df.where(has_token)).where(has_token).count()
    )
