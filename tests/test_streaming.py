"""Streaming jobs over folders of arriving files, including a restart.

All rows here are made up for the test.
"""

import datetime
import tempfile

from pyspark.sql import functions as F

from feedcheck.operators.history import merge_snapshot, with_record_hash
from feedcheck.streaming import jobs

T = datetime.datetime
SHIP_SCHEMA = "shipment_id bigint, extracted_at timestamp, booked_at timestamp, weight_kg double, mode string"


def _arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_first_arrivals_survive_a_restart(spark):
    work = tempfile.mkdtemp(prefix="run-")
    arrivals, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    schema = spark.createDataFrame([], SHIP_SCHEMA).schema
    _arrive(spark, arrivals, [(1, T(2024, 1, 1), T(2024, 1, 1), 1.0, "AIR"),
                              (2, T(2024, 1, 1), T(2024, 1, 1), 2.0, "SEA"),
                              (1, T(2024, 1, 1, 5), T(2024, 1, 1), 9.0, "AIR")], SHIP_SCHEMA)
    cols = ["extracted_at", "weight_kg"]
    first = jobs.first_arrivals(spark, arrivals, schema, ckpt, out, cols)
    assert {r["shipment_id"]: r["weight_kg"] for r in first.collect()} == {1: 1.0, 2: 2.0}
    # a re-send of 1 and a new shipment 3 arrive; the job restarts from its checkpoint
    _arrive(spark, arrivals, [(1, T(2024, 1, 2), T(2024, 1, 1), 5.0, "AIR"),
                              (3, T(2024, 1, 2), T(2024, 1, 2), 3.0, None)], SHIP_SCHEMA)
    second = jobs.first_arrivals(spark, arrivals, schema, ckpt, out, cols)
    assert {r["shipment_id"]: r["weight_kg"] for r in second.collect()} == {1: 1.0, 2: 2.0, 3: 3.0}
    assert second.count() == 3


def test_violations_hourly_count_late_rows(spark):
    work = tempfile.mkdtemp(prefix="run-")
    arrivals = f"{work}/in"
    schema = spark.createDataFrame([], SHIP_SCHEMA).schema
    _arrive(spark, arrivals, [(1, T(2024, 1, 1, 3), T(2024, 1, 1, 1, 30), -1.0, "AIR")], SHIP_SCHEMA)
    # extracted weeks later, booked in the same hour as the first row
    _arrive(spark, arrivals, [(2, T(2024, 2, 1), T(2024, 1, 1, 1, 10), -2.0, "air")], SHIP_SCHEMA)
    flags = [("weight_kg", "min", F.col("weight_kg") < 0), ("mode", "allowed", ~F.col("mode").isin("AIR", "SEA"))]
    out = jobs.violations_hourly(spark, arrivals, schema, flags, f"{work}/ckpt", f"{work}/out")
    got = {(r["window_start"], r["column_name"], r["rule"]): r["violations"] for r in out.collect()}
    assert got == {(T(2024, 1, 1, 1), "weight_kg", "min"): 2, (T(2024, 1, 1, 1), "mode", "allowed"): 1}


def test_history_on_arrival_equals_batch_merges(spark):
    work = tempfile.mkdtemp(prefix="run-")
    arrivals = f"{work}/in"
    snap_schema = "snapshot_date date, code string, name string"
    history = spark.createDataFrame(
        [("a", "A", datetime.date(2023, 1, 1), None)],
        "code string, name string, effective_from date, effective_upto date",
    )
    d1, d2 = datetime.date(2024, 1, 31), datetime.date(2024, 2, 29)
    _arrive(spark, arrivals, [(d1, "a", "A2"), (d1, "b", "B")], snap_schema)
    schema = spark.createDataFrame([], snap_schema).schema
    jobs.history_on_arrival(spark, arrivals, schema, history, f"{work}/ckpt", f"{work}/out")
    _arrive(spark, arrivals, [(d2, "a", "A2")], snap_schema)
    streamed = jobs.history_on_arrival(spark, arrivals, schema, history, f"{work}/ckpt", f"{work}/out")
    batch = with_record_hash(history)
    for day, rows in ((d1, [("a", "A2"), ("b", "B")]), (d2, [("a", "A2")])):
        batch = merge_snapshot(batch, spark.createDataFrame(rows, "code string, name string"), day)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_a_snapshot_in_several_files_keeps_all_rows(spark):
    work = tempfile.mkdtemp(prefix="run-")
    arrivals, snap_schema = f"{work}/in", "snapshot_date date, code string, name string"
    history = spark.createDataFrame([("a", "A", datetime.date(2023, 1, 1), None)],
                                    "code string, name string, effective_from date, effective_upto date")
    d1, d2 = datetime.date(2024, 1, 31), datetime.date(2024, 2, 29)
    schema = spark.createDataFrame([], snap_schema).schema
    # The second file of the first date comes after the next date, and after a restart.
    for rows in ([(d1, "a", "A")], [(d1, "b", "B")], [(d2, "a", "A"), (d2, "c", "C")], [(d1, "c", "C")]):
        _arrive(spark, arrivals, rows, snap_schema)
        streamed = jobs.history_on_arrival(spark, arrivals, schema, history, f"{work}/ckpt", f"{work}/out")
    batch = with_record_hash(history)
    for day, rows in ((d1, [("a", "A"), ("b", "B"), ("c", "C")]), (d2, [("a", "A"), ("c", "C")])):
        batch = merge_snapshot(batch, spark.createDataFrame(rows, "code string, name string"), day)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
