"""Lifetime value arrives as exported text and is parsed once."""

from __future__ import annotations

import pytest

from armscope.functions.parsing import is_unparseable, parse_decimal_text

CASES = [
    ("79.99", 79.99),
    (" 79.99 ", 79.99),
    ("\t14.99\n", 14.99),
    ("0.00", 0.0),
    ("-99.99", -99.99),
    ("-0.00", 0.0),
    ("1e3", 1000.0),
    (".5", 0.5),
    ("", None),
    ("   ", None),
    ("N/A", None),
    ("NaN", None),
    ("nan", None),
    ("Infinity", None),
    ("-inf", None),
    ("$79.99", None),
    ("1e999", None),
    ("12abc", None),
    (None, None),
]


def test_parse_decimal_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "ltv string")
    got = [r.v for r in df.select(parse_decimal_text("ltv").alias("v")).collect()]
    for (text, want), value in zip(CASES, got):
        assert value == pytest.approx(want) if want is not None else value is None, (text, value)


def test_unparseable_flags_only_present_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "ltv string")
    flags = [r.q for r in df.select(is_unparseable("ltv").alias("q")).collect()]
    for (text, want), flag in zip(CASES, flags):
        assert flag == (text is not None and want is None), text
