"""Unusual files among made-up statistics."""

from pyspark.sql import functions as F

from feedcheck.operators.profiling import anomalous_files, column_references
from feedcheck.operators.rules import surplus_copies


def test_a_few_violations_are_no_anomaly(spark):
    # Path, data rows, nulls and values outside the allowed list of one column.
    files = [("a", 100, 0, 0), ("b", 102, 0, 0), ("c", 98, 1, 0), ("few", 100, 0, 1), ("many", 100, 0, 40), ("short", 2, 0, 0),
             ("null", 100, 60, 0)]
    zeros = {c: F.lit(0) for c in ("v_min", "v_max", "v_length", "v_denied", "v_format", "v_type")}
    rows = spark.createDataFrame(files, "path string, data_rows long, v_null long, v_allowed long").withColumns(
        {"feed": F.lit("F"), "file_format": F.lit("csv"), "non_null": F.expr("data_rows - v_null"), **zeros})
    stats = rows.withColumns({"column_name": F.lit("x"), "data_rows": F.lit(None).cast("long")}).unionByName(
        rows.withColumn("column_name", F.lit(None).cast("string")))
    verdicts = rows.select("path", F.col("path").isin("few", "many", "null").cast("int").alias("code"))
    found = {(r["path"], r["metric"]) for r in anomalous_files(verdicts, stats).collect()}
    assert found == {("many", "violation_rate"), ("short", "log_rows"), ("null", "null_rate")}


def test_copies_are_counted_exactly(spark):
    rows = [("a", 0.0), ("a", -0.0), ("a", float("nan")), ("a", float("nan")), ("a", 1.0), ("b", 1.0), ("b", None), ("b", None)]
    found = surplus_copies(spark.createDataFrame(rows, "k string, value double"), ["k"])
    assert {r["k"]: r["v_unique"] for r in found.collect() if r["v_unique"]} == {"a": 2}


def test_columns_refer_to_those_that_have_their_values(spark):
    columns = {("F", "id"): range(20), ("G", "ref"): [*range(1, 10), 99, None], ("G", "same"): range(20), ("H", "no"): range(30, 40)}
    cells = spark.createDataFrame([(feed, name, None if v is None else str(v)) for (feed, name), values in columns.items()
                                   for v in [*values, *values]], "feed string, column_name string, value string")
    assert sorted(map(tuple, column_references(cells).collect())) == [
        ("F", "id", "G", "same", 20, 20), ("G", "ref", "F", "id", 10, 9), ("G", "ref", "G", "same", 10, 9),
        ("G", "same", "F", "id", 20, 20)]
