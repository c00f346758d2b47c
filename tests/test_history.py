"""Type-2 history merges: edge cases and laws."""

import datetime

from pyspark.sql import functions as F

from feedcheck.functions.hashing import record_hash
from feedcheck.operators import history as h

D = datetime.date(2024, 1, 31)
START = datetime.date(2023, 1, 1)


def _history(spark, rows, schema="a string, b string"):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("effective_from", F.lit(START)).withColumn("effective_upto", F.lit(None).cast("date"))


def _hash_of(spark, row, schema="a string, b string"):
    df = spark.createDataFrame([row], schema)
    return df.select(record_hash(df).alias("h")).first()["h"]


def test_hash_laws(spark):
    assert _hash_of(spark, ("ab", "c")) != _hash_of(spark, ("a", "bc"))
    assert _hash_of(spark, ("x", None)) != _hash_of(spark, ("x", ""))
    assert _hash_of(spark, ("x", "y ")) != _hash_of(spark, ("x", "y"))
    assert _hash_of(spark, ("x", "y")) == _hash_of(spark, ("y", "x"), "b string, a string")


def test_hash_is_sha1_of_length_prefixed_text(spark):
    import hashlib

    expected = hashlib.sha1("1:x1:yN".encode("utf-8")).hexdigest()
    assert _hash_of(spark, ("x", "y", None), "a string, b string, c string") == expected


def _merge(spark, hist_rows, snap_rows, snap_schema="a string, b string"):
    hist = _history(spark, hist_rows)
    snap = spark.createDataFrame(snap_rows, snap_schema)
    return h.merge_snapshot(hist, snap, D)


def test_edge_cases(spark):
    out = _merge(spark, [("ab", "c")], [("a", "bc")]).collect()
    assert len(out) == 2 and {r["effective_upto"] for r in out} == {None, D - datetime.timedelta(days=1)}
    out = _merge(spark, [("x", None)], [("x", None)]).collect()
    assert len(out) == 1 and out[0]["effective_upto"] is None and out[0]["effective_from"] == START
    out = _merge(spark, [("x", None)], [("x", "")]).collect()
    assert len(out) == 2
    out = _merge(spark, [("x", "y")], [("y", "x")], "b string, a string").collect()
    assert len(out) == 1 and out[0]["effective_from"] == START
    out = _merge(spark, [("x", "y")], [("x", "y"), ("x", "y")]).collect()
    assert len(out) == 1
    out = _merge(spark, [("x", "y")], [], "a string, b string").collect()
    assert len(out) == 1 and out[0]["effective_upto"] == D - datetime.timedelta(days=1)


def test_new_column_is_added_as_null(spark):
    out = _merge(spark, [("x", "y")], [("x", "y", "z")], "a string, b string, c string")
    rows = out.collect()
    assert "c" in out.columns and len(rows) == 2
    closed = [r for r in rows if r["effective_upto"] is not None][0]
    assert closed["c"] is None


def test_merge_is_the_union_of_its_parts_and_idempotent(spark):
    hist_rows = [("k1", "a"), ("k2", "b"), ("k3", "c")]
    hist = _history(spark, hist_rows).unionByName(
        spark.createDataFrame([("k4", "old")], "a string, b string")
        .withColumn("effective_from", F.lit(datetime.date(2022, 1, 1)))
        .withColumn("effective_upto", F.lit(datetime.date(2022, 12, 31)))
    )
    snap = spark.createDataFrame([("k1", "a"), ("k2", "B"), ("k4", "old"), ("k5", "e")], "a string, b string")
    merged = h.merge_snapshot(hist, snap, D)
    parts = (h.unchanged_rows(hist, snap, D).unionByName(h.closed_rows(hist, snap, D))
             .unionByName(h.inserted_rows(hist, snap, D)))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, parts.collect()))
    # open rows equal the distinct snapshot
    open_rows = {(r["a"], r["b"]) for r in merged.where("effective_upto IS NULL").collect()}
    assert open_rows == {tuple(r) for r in snap.collect()}
    # the closed k4 version stays, and k4 gains a new open version
    assert merged.where("a = 'k4'").count() == 2
    # merging the same snapshot again changes nothing
    again = h.merge_snapshot(merged, snap, D)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_history_integrity(spark):
    rows = [
        ("c1", datetime.date(2023, 1, 1), None), ("c1", datetime.date(2023, 6, 1), None),
        ("c2", datetime.date(2023, 1, 1), datetime.date(2023, 6, 30)), ("c2", datetime.date(2023, 6, 30), None),
        ("c3", datetime.date(2023, 5, 1), datetime.date(2023, 4, 1)),
        ("c4", datetime.date(2023, 1, 1), datetime.date(2023, 1, 31)), ("c4", datetime.date(2023, 2, 1), None),
    ]
    df = spark.createDataFrame(rows, "carrier_code string, effective_from date, effective_upto date")
    got = {(r["carrier_code"], r["problem"], r["versions"]) for r in h.history_integrity(df).collect()}
    assert got == {("c1", "multiple_open", 2), ("c1", "overlap", 2), ("c2", "overlap", 2), ("c3", "inverted", 1)}


def test_untracked_columns_open_no_version(spark):
    schema = "a string, loaded string"
    history = h.with_record_hash(_history(spark, [("x", "monday"), ("y", "monday")], schema), ("loaded",))
    snapshot = spark.createDataFrame([("x", "tuesday"), ("z", "tuesday"), ("z", "noon")], schema)
    merged = h.merge_snapshot(history, snapshot, D, untracked=("loaded",))
    rows = {r.a: r for r in merged.collect()}
    assert merged.count() == 3 and rows["x"].loaded == "monday" and rows["x"].effective_upto is None
    assert rows["y"].effective_upto == datetime.date(2024, 1, 30) and rows["z"].effective_from == D
