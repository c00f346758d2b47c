"""CSV splitting, number and date tests, and rule-text normalisation."""

from pyspark.sql import functions as F

from feedcheck.functions import text


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_csv_fields(spark):
    cases = {
        "a,,b": ["a", None, "b"],
        ",a": [None, "a"],
        '"x,y",z': ["x,y", "z"],
        'a,"q""w",': ["a", 'q"w', None],
        '"",x': [None, "x"],
        '"a"b,c': ['"a"b', "c"],
        "a, SEA ,b": ["a", " SEA ", "b"],
    }
    for line, expected in cases.items():
        assert _one(spark, text.parse_csv_line, line) == expected, line


def test_field_count_counts_commas_outside_quotes(spark):
    assert _one(spark, lambda c: F.size(text.split_csv_raw(c)), 'a,"b,c",d,') == 4


def test_header_strips_bom_and_carriage_return(spark):
    assert _one(spark, text.parse_csv_header, '﻿id,"na,me",,x\r') == ["id", "na,me", "", "x"]


def test_number_test(spark):
    good = ["1", "-1.5", "+.5", "1e7", "2.5E-3", "007"]
    bad = ["12,5", "n/a", "NaN", "1d", " 5", "", "1."]
    for v in good:
        assert _one(spark, text.is_number_text, v), v
    for v in bad:
        assert not _one(spark, text.is_number_text, v), v


def test_date_test(spark):
    good = ["2024-02-29", "2024-01-02 03:04:05", "2024-01-02T03:04:05.123456"]
    bad = ["2024-02-30", "04/05/2024", "2024-1-02", "2024-01-02 25:00:00", "20240102"]
    for v in good:
        assert _one(spark, text.is_date_text, v), v
    for v in bad:
        assert not _one(spark, text.is_date_text, v), v


def test_date_format_patterns(spark):
    fmt = "yyyy-MM-dd HH:mm:ss"
    assert _one(spark, lambda c: text.matches_date_format(c, fmt), "2024-01-22 08:48:13")
    assert not _one(spark, lambda c: text.matches_date_format(c, fmt), "2024-01-22")
    assert not _one(spark, lambda c: text.matches_date_format(c, "yyyy-MM-dd"), "2024-13-01")
    assert _one(spark, lambda c: text.matches_format(c, "number", "#0"), "-12")
    assert not _one(spark, lambda c: text.matches_format(c, "number", "#0"), "1.5")
    assert _one(spark, lambda c: text.matches_format(c, None, "SKU-[0-9]{5}"), "SKU-12345")
    assert not _one(spark, lambda c: text.matches_format(c, None, "SKU-[0-9]{5}"), "xSKU-12345")


def test_rule_text_off_values(spark):
    for v in ["", " ", "na", "NA", "null", "NULL", None]:
        assert _one(spark, text.rule_text, v) is None, v
    for v in ["  ", "abc", "0"]:
        assert _one(spark, text.rule_text, v) == v


def test_run_order_defaults_to_one(spark):
    assert _one(spark, text.trimmed_order, " 2") == 2
    assert _one(spark, text.trimmed_order, "x") == 1
    assert _one(spark, text.trimmed_order, None) == 1


def test_long_fractions_and_tabs(spark):
    from feedcheck.functions.text import timestamp_of_text, trimmed_order

    row = spark.createDataFrame([("2024-01-02 03:04:05.123456789", "2\t")], "t string, n string").select(
        timestamp_of_text(F.col("t")).cast("string").alias("t"), trimmed_order(F.col("n")).alias("n")).first()
    assert row.t == "2024-01-02 03:04:05.123456" and row.n == 2
