"""Shipment reports checked against brute-force answers on rows the test builds.

All shipments here are made up for the test.
"""

import datetime
import math
import random

from feedcheck.operators import shipments as ops


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        mode = rng.choice(["AIR", "SEA", "air", None, "ROAD"])
        weight = rng.choice([float("nan"), None, rng.uniform(-5, 5000)])
        carrier = "HOT" if i % 3 == 0 else f"C{rng.randint(1, 400)}"
        out.append((i % 2500, datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=i), mode, weight, carrier))
    return out


SCHEMA = "shipment_id bigint, extracted_at timestamp, mode string, weight_kg double, carrier_code string"


def test_numeric_profile_skips_nan_and_null(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["column_name"]: r for r in ops.numeric_profile(df, ["weight_kg"]).collect()}["weight_kg"]
    vals = [r[3] for r in rows if r[3] is not None and not math.isnan(r[3])]
    mean = sum(vals) / len(vals)
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
    assert got["count"] == len(vals)
    assert math.isclose(got["mean"], mean, rel_tol=1e-9) and math.isclose(got["stddev"], sd, rel_tol=1e-9)
    assert got["min"] == min(vals) and got["max"] == max(vals)


def test_quantiles_are_within_rank_tolerance(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for r in ops.quantiles_by_group(df, "mode", "weight_kg").collect():
        group = sorted(x[3] for x in rows if x[2] == r["mode"] and x[3] is not None and not math.isnan(x[3]))
        n, q, w = len(group), r["quantile"], r["weight_kg"]
        assert w in group
        assert sum(v < w for v in group) <= (q + 0.01) * n
        assert sum(v <= w for v in group) >= (q - 0.01) * n


def test_frequent_values_and_distinct_estimates(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["column_name"], r["value"]): r["approx_rows"] for r in ops.frequent_values(df, ["carrier_code"]).collect()}
    n = len(rows)
    assert got[("carrier_code", "HOT")] == sum(r[4] == "HOT" for r in rows)
    assert all(v > 0.01 * n for v in got.values())
    est = {r["column_name"]: r["distinct_estimate"] for r in ops.approx_distinct(df, ["carrier_code", "shipment_id"]).collect()}
    exact = {"carrier_code": len({r[4] for r in rows}), "shipment_id": len({r[0] for r in rows})}
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_latest_and_first_versions_pick_whole_rows(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    latest = {r["shipment_id"]: r for r in ops.latest_versions(df, columns=["extracted_at", "mode"]).collect()}
    first = {r["shipment_id"]: r for r in ops.first_versions(df, columns=["extracted_at", "mode"]).collect()}
    for sid in (0, 1, 2499):
        versions = [r for r in rows if r[0] == sid]
        top = max(versions, key=lambda r: r[1])
        low = min(versions, key=lambda r: r[1])
        assert (latest[sid]["extracted_at"], latest[sid]["mode"]) == (top[1], top[2])
        assert (first[sid]["extracted_at"], first[sid]["mode"]) == (low[1], low[2])


def test_lag_does_not_depend_on_the_session_time_zone(spark):
    # Made-up row around the change to summer time in New York.
    rows = spark.sql("SELECT 1L AS shipment_id, timestamp_ntz'2024-03-08 12:00:00' AS booked_at, "
                     "timestamp_ntz'2024-03-11 12:30:00' AS extracted_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.lag_hours for r in ops.late_rows(rows).collect()] == [72.5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
