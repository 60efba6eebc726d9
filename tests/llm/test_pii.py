"""Tests for PII detection against a regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.datasets import physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    write_data_dir,
    table,
    with_clashing_columns,
)
from tillproof.llm import pii, queries

CARD_NUMBER = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, span: str) -> bool:
    digits = [int(character) for character in reversed(span) if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in span.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_search(doc) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, doc.text or "")
            if is_valid(kind, match[0])
        ]
        for kind, pattern in PATTERNS.items()
    ]
    serialized = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        doc.doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


@pytest.fixture(scope="module")
def examine(spark):
    """Return a function that detects and redacts PII, producing ``text``, ``spans`` and ``masked`` per row."""
    spans = pii.find_spans(F.col("text"))
    masked = pii.redact(F.col("text"), F.col("spans"))

    def detect_and_redact(texts) -> list:
        df = table(spark, "text string", zip(texts))
        return df.withColumn("spans", spans).withColumn("masked", masked).collect()

    return detect_and_redact


def test_sample_documents_match_regex_reference(spark, medium_data):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet").collect()
    spans_df = queries.personal_data_spans(spark, medium_data)
    assert to_multiset(spans_df) == to_multiset(map(plain_search, docs))
    assert not re.search("Python|Pandas|Arrow|RDD|Exchange", physical_plan(spans_df))


def test_fuzzed_and_edge_case_texts_match_regex_reference(
    spark, odd_documents, tmp_path
):
    fragments = [
        CARD_NUMBER,
        "4111111111111111",
        "a@b.c",
        "1.2.3",
        "255",
        "256",
        "0007",
        "+1 (555) 010",
        "😀",
    ]
    fragments += [*"..--  @+_0aé\n", "0" * 15]
    rng = random.Random(0)
    fuzzed_rows = [(n, "".join(rng.choices(fragments, k=14))) for n in range(10, 4000)]
    docs = odd_documents.union(table(spark, DOCUMENTS_SCHEMA, fuzzed_rows))
    data_dir = write_data_dir(tmp_path, documents=with_clashing_columns(docs))
    assert to_multiset(queries.personal_data_spans(spark, data_dir)) == to_multiset(
        map(plain_search, docs.collect())
    )


def test_additional_recognizers_use_checksums_and_context(examine):
    expected = {
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "Amex 378282246310005": [("short_card", 0.65)],
        "Amex 378282246310006": [],
        "discard 378282246310005": [],
        "RUT 12.345.678-5": [("tax_id", 0.75)],
        "RUT 12.345.678-6": [],
        "123-45-6789 is the SSN": [("ssn", 0.65)],
        "sample SSN 123-45-6789": [],
        "SSN" + " " * pii.CONTEXT_CHARACTERS + "123-45-6789": [],
        "TELÉFONO: (202) 555-0100": [("local_phone", 0.65)],
        "call +1 (202) 555-0100": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
        f"order {CARD_NUMBER}": [("card", 0.6)],
    }
    assert {
        r.text: [(s.kind, s.score) for s in r.spans] for r in examine(expected)
    } == expected


def test_base_recognizers_meet_min_score_after_context_penalty():
    lowest_score = (
        min(recognizer.score for recognizer in pii.BASE_RECOGNIZERS) - pii.DOUBT_PENALTY
    )
    assert round(lowest_score, 2) >= pii.MIN_SCORE


def test_masking(examine):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    expected = {
        f"😀 a@b.test{bom} é {CARD_NUMBER}.": f"😀 [EMAIL]{bom} é [CARD].",
        f"{bom}10.0.0.1": f"{bom}[IP]",
        "x@10.0.0.1.test and 10.0.0.2": "[EMAIL] and [IP]",
        "clean": "clean",
        "": "",
        None: None,
    }
    assert {row.text: row.masked for row in examine(expected)} == expected


def test_masks_long_runs_and_many_spans_without_truncation(examine):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    *near_misses, long_domain, many_spans = examine(
        [*(f"{run}, a@b.c" for run in runs), "a@b" + ".c" * 150_000, "é a@b.c" * 20_000]
    )
    assert [row.masked for row in near_misses] == [f"{run}, [EMAIL]" for run in runs]
    assert long_domain.masked == "[EMAIL]"
    assert many_spans.masked == "é [EMAIL]" * 20_000


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, documents=table(spark, DOCUMENTS_SCHEMA, []))
    assert queries.personal_data_spans(spark, data_dir).collect() == []
