"""Personal data spans against plain regular expressions. All names and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.row_compare import assert_same_rows
from tidemark.llm import personal_data
from tidemark.sources.tables import read_table

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    """Base spans as start, kind and end."""
    checks = {"email": lambda m: True, "ip": lambda m: all(int(part) <= 255 for part in m.split(".")),
              "card": lambda m: 14 <= len(re.findall("[0-9]", m)) <= 19 and plain_luhn(re.findall("[0-9]", m)),
              "phone": lambda m: 10 <= len(re.findall("[0-9]", m)) <= 15}
    order = list(PATTERNS)
    return [(start, order[k], end) for start, k, end in sorted(
        (m.start(), order.index(kind), m.end()) for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text) if checks[kind](m[0]))]


def base_of(text):
    return [span for span in personal_data.personal_spans(text.lower()) if span[1] in personal_data.BASE_KINDS]


@settings(max_examples=3000, deadline=None)
@given(st.text("09.@+- (a%é\n1", max_size=40) | st.lists(st.sampled_from(
    ["4111111111111111", "1.2.3.4", "256.", "+49 30 123456", "a@b.c", "@", ".", " ", "-", "7", "x"])).map("".join))
def test_base_spans_are_those_of_the_patterns(text):
    assert base_of(text) == plain_spans(text)


def test_query_gives_the_patterns_spans_for_every_document(spark, data_dir):
    for root in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        expected = []
        for doc_id, text in read_table(spark, root, "documents").select("doc_id", "text").collect():
            spans = plain_spans(text or "")
            listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
            expected.append((doc_id, *(sum(s[1] == kind for s in spans) for kind in PATTERNS),
                             hashlib.sha256(listed.encode()).hexdigest()))
        assert_same_rows(personal_data.personal_data(spark, root).drop("spans"), expected)


@pytest.mark.parametrize("text, value, kind", [
    ("Pay to IBAN: DE89 3704 0044 0532 0130 00 by Friday", "DE89 3704 0044 0532 0130 00", "iban"),
    ("Account number: 12345678, closed", "12345678", "account"),
    ("see https://jdoe:pw@intranet/x", "jdoe", "login")])
def test_cues_lead_to_values(text, value, kind):
    start = text.index(value)
    assert personal_data.personal_spans(text.lower()) == [(start, kind, start + len(value))]


@pytest.mark.parametrize("text", ["the account of 1999", "IBAN DE89 3704 0044 0532 0130 01", "https://example.com/a@b",
                                  "version 1.2.3", "4111 1111 1111 1112", "Taiwan and Libanon"])
def test_harmless_text_has_no_spans(text):
    assert personal_data.personal_spans(text.lower()) == []


def test_long_texts_take_time_in_proportion():
    for part in ("1", "1.", "a@", "+1 ", "1 ", "account ", "iban de12 ", "http://a"):
        personal_data.personal_spans(part * 200_000)


def test_masked_text_and_odd_rows(spark):
    rows = [("Écrire à jo@example.org ou +33 1 23 45 67 89.",), (None,), ("",), ("nothing",)]
    docs = spark.createDataFrame(rows, "text string").withColumn("spans", personal_data.find_personal_data(F.col("text")))
    found = [row[0] for row in docs.select(personal_data.masked(F.col("text"), F.col("spans"))).collect()]
    assert found == ["Écrire à [email] ou [phone].", None, "", "nothing"]
    broken = spark.sql("SELECT CAST(X'61FF406220612E62406320406A406B2E6C' AS STRING) AS text")
    assert broken.select(F.size(personal_data.find_personal_data(F.col("text")))).first()[0] == 1
