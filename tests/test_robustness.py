"""Long and odd input, shared transformations and writes after a failed one."""

import os

from feedcheck.functions import text
from feedcheck.operators.transform import run_order
from feedcheck.sources.sinks import VersionedTable


def test_long_quoted_fields_are_parsed(spark):
    # Made-up lines: a very long field and one with thousands of doubled quotes.
    long, quotes = "x," * 50_000, '""' * 5_000
    lines = spark.createDataFrame([(f'a,"{long}",b',), (f'a,"{quotes}",b',)], "line string")
    rows = lines.select(text.split_csv_raw(lines.line).alias("raw")).selectExpr("raw", "raw[1] as field")
    found = [(len(r.raw), r.value) for r in rows.select("raw", text.unquote(rows.field).alias("value")).collect()]
    assert found == [(3, long), (3, '"' * 5_000)]


def test_outputs_that_share_a_transformation_all_run():
    config = lambda order, table, name, dep=None: {
        "config_order": order, "output_table": table, "transformation": name, "dependent_transformation": dep}
    configs = [config(2, "b", "clean"), config(1, "c", "sum", "clean"), config(3, "d", "clean"), config(4, "e", None)]
    assert [c["output_table"] for c in run_order(configs)] == ["b", "c", "d", "e"]


def test_a_failed_write_does_not_block_the_next(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.write(spark.range(1))
    os.makedirs(tmp_path / "table" / "v000002")
    os.makedirs(tmp_path / "table" / "v000002-failed")
    table.write(spark.range(2))
    assert table.versions() == [1, 2] and table.read().count() == 2 and table.read(1).count() == 1
