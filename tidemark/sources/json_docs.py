"""Parsing landed JSON documents stored one per row.

A document loads only when its text is exactly one JSON value with no object
repeating a key. Spark's ``try_parse_json`` rejects malformed text and
repeated keys but stops after the first value, so the text is parsed as
``[<text>,<mark>]``, the mark being a hash of the text: only when the parser
read the text to its end, as one value, does the array hold exactly two
elements, the document and the mark. Parsing, checking and flattening are
row-local, so they run where the scan runs, with no shuffle.

Only for the few documents the JVM parser rejects does a small Python helper
tell a syntax error apart from a repeated key; it runs (Arrow-batched) on
those rows alone, after a filter.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

UNPARSED = "unparsed"


class _RepeatedKey(Exception):
    pass


def _no_repeated_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _RepeatedKey()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def failure_reason(text: str | None) -> str:
    """'parse' for text that is not exactly one JSON value, else 'duplicate_key'."""
    if text is None:
        return "parse"
    try:
        json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "parse"
    try:
        json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_repeated_keys)
    except _RepeatedKey:
        return "duplicate_key"
    return "parse"


def _failure_reasons(texts: pd.Series) -> pd.Series:
    return texts.map(failure_reason)


def json_failure_reason(text: Column) -> Column:
    """Arrow-batched classification of rejected text (see ``failure_reason``)."""
    return F.pandas_udf(_failure_reasons, StringType())(text)


def with_parsed_document(docs: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``_wrapped`` (the bracketed parse) and ``_doc`` (the single root value).

    ``_wrapped`` is NULL when the text is malformed or repeats a key; ``_doc``
    is NULL unless the text holds exactly one value and nothing after it.
    """
    mark = F.xxhash64(body)
    wrapped = docs.withColumn("_wrapped", F.try_parse_json(
        F.concat(F.lit("["), F.col(body), F.lit(","), mark.cast("string"), F.lit("]"))))
    at_end = F.expr("try_variant_get(_wrapped, '$[1]', 'bigint')") == mark
    one_value = at_end & F.expr("variant_get(_wrapped, '$[2]') IS NULL")
    return wrapped.withColumn("_doc", F.when(one_value, F.expr("variant_get(_wrapped, '$[0]')")))


def document_reason(structure_error: tuple[Column, str], bad_value: Column) -> Column:
    """First failing check in order: unparsed (classified later), parse, structure, bad_value."""
    structure_test, structure_reason = structure_error
    return (F.when(F.col("_wrapped").isNull(), F.lit(UNPARSED))
            .when(F.col("_doc").isNull(), F.lit("parse"))
            .when(structure_test, F.lit(structure_reason))
            .when(bad_value, F.lit("bad_value")))


def classify_rejected(rejected: DataFrame, body: str = "body") -> DataFrame:
    """Replace the ``unparsed`` placeholder with 'parse' or 'duplicate_key'.

    Takes documents already filtered to the rejected ones, so the Python
    helper only ever sees those few rows; the check itself runs once.
    """
    reason = F.col("reason")
    # Spark evaluates a Python function for every row it gets, so texts whose
    # reason is known are passed as NULL.
    unparsed = F.when(reason == UNPARSED, F.col(body))
    return rejected.withColumn(
        "reason", F.when(reason == UNPARSED, json_failure_reason(unparsed)).otherwise(reason))
