"""Raw file scans, versioned tables and catalog overwrites.

The files written here are made up for the test.
"""

import tempfile

from pyspark.sql import functions as F

from feedcheck.sources.files import scan_files, scan_text_lines
from feedcheck.sources.sinks import VersionedTable, overwrite_table


def test_scan_files_reads_header_and_tags_source(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = f"{folder}/ok.csv"
    with open(path, "w") as f:
        f.write("id,mode,kg\n1,AIR,1.5\n2,SEA,3\n")
    df = scan_files(spark, [path], "CSV")
    rows = {r["id"]: (r["mode"], r["kg"]) for r in df.collect()}
    assert rows == {1: ("AIR", 1.5), 2: ("SEA", 3.0)}
    assert all(r["source_file"].endswith("ok.csv") for r in df.collect())
    lines = scan_text_lines(spark, [path]).collect()
    assert len(lines) == 3


def test_scan_files_matches_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    texts = {"a.csv": "id,mode,kg\n1,AIR,1.5\n", "b.csv": "kg,id,mode\n2,2,SEA\n", "c.csv": "mode,id\nRAIL,x3\n"}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    rows = scan_files(spark, [f"{folder}/{name}" for name in texts], "csv").select("id", "mode", F.col("kg").cast("double"))
    assert sorted(map(tuple, rows.collect())) == [("1", "AIR", 1.5), ("2", "SEA", 2.0), ("x3", "RAIL", None)]


def test_versioned_table_keeps_old_version_until_commit(spark):
    root = tempfile.mkdtemp(prefix="run-") + "/t"
    table = VersionedTable(spark, root)
    assert not table.exists()
    table.write(spark.createDataFrame([(1,)], "a int"))
    table.write(spark.createDataFrame([(2,), (3,)], "a int"))
    assert table.versions() == [1, 2]
    assert sorted(r["a"] for r in table.read().collect()) == [2, 3]
    assert [r["a"] for r in table.read(1).collect()] == [1]


def test_overwrite_table_keeps_old_columns(spark):
    name = "feedcheck_overwrite_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    overwrite_table(spark.createDataFrame([(1, "x")], "a int, b string"), name)
    overwrite_table(spark.createDataFrame([(2,)], "a int"), name)
    got = spark.table(name).collect()
    assert [(r["a"], r["b"]) for r in got] == [(2, None)]
    spark.sql(f"DROP TABLE IF EXISTS {name}")
