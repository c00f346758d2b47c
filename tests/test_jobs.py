"""Restartable jobs: a rerun judges, loads and applies nothing twice.

All files, paths and values here are made up for the test.
"""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from feedcheck.operators import validation
from feedcheck.plans import landing_jobs, shipment_jobs
from feedcheck.sources.table_group import TableGroup
from test_landing_verdicts import CASES, ROOT, build_zone


def _new_root():
    return tempfile.mkdtemp(prefix="run-")


def test_validation_resumes_and_loads_once(spark):
    zone = build_zone(spark)
    root = _new_root()
    first = landing_jobs.validate_zone(zone, root)
    n = first["verdicts"].count()
    assert n == len(CASES) + 1
    # a second run finds every path judged and adds nothing
    again = landing_jobs.validate_zone(zone, root)
    assert again["verdicts"].count() == n
    assert again["verdicts"].select("path").distinct().count() == n
    # loads take only accepted files, and a rerun loads nothing new
    ledger = landing_jobs.load_accepted(zone, again["verdicts"], root)
    accepted = {r["path"] for r in again["verdicts"].where("code = 0").collect()}
    assert {r["path"] for r in ledger.collect()} == accepted
    ok = f"{ROOT}/A/B/C/D/ok.csv"
    assert {r["path"]: r["rows_loaded"] for r in ledger.collect()}[ok] == 2
    rerun = landing_jobs.load_accepted(zone, again["verdicts"], root)
    assert rerun.count() == ledger.count()
    table = landing_jobs.loaded_table(spark, root, "A_B_C_D")
    assert table.count() == sum(r["rows_loaded"] for r in ledger.collect())
    # typed columns: numbers as doubles, dates as timestamps
    types = dict(table.dtypes)
    assert types["kg"] == "double" and types["day"] == "timestamp" and types["ref"] == "string"


def test_rules_that_alone_block_a_file(spark, judged):
    routes = build_zone(spark).routes
    rules = {(r["feed"], r["column_name"], r["rule"]): tuple(r[3:]) for r in
             validation.blocking_rules(judged["findings"], routes).collect()}
    files = judged["findings"].select("path").distinct().count()
    assert rules["A_B_C_D", "kg", "max"] == (files, 2, 1, 2)
    assert rules["A_B_C_D", "kg", "min"] == (files, 2, 1, 2)
    assert rules["A_B_C_D", "ref", "denied"] == (files, 1, 1, 1)
    assert rules["A_B_C_D", "ref", "length"] == (files, 1, 1, 1)


def test_trend_counts_files_and_rows_of_each_day(spark):
    findings = spark.createDataFrame([("a", "kg", "max", 3), ("b", "kg", "max", 0), ("c", "kg", "max", 1)],
                                     "path string, column_name string, rule string, violations bigint")
    at = datetime.datetime(2024, 1, 5, 23)
    files = spark.createDataFrame([("a", "F", at), ("b", "F", at), ("c", "F", at + datetime.timedelta(1)), ("d", "F", at)],
                                  "path string, feed string, modified_at timestamp_ntz")
    counts = spark.createDataFrame([("a", 10), ("b", 5), ("c", 1), ("d", 9)], "path string, data_rows bigint")
    assert sorted(map(tuple, validation.rule_trend(findings, files, counts).collect())) == [
        ("F", at.date(), "kg", "max", 2, 15, 3), ("F", datetime.date(2024, 1, 6), "kg", "max", 1, 1, 1)]


def test_quarantine_lists_codes_per_line(spark):
    zone = build_zone(spark)
    bad = {(r["path"], r["line_no"]): r["codes"] for r in landing_jobs.quarantine_flags(
        zone, validation.eligible_files(zone).select("path")).collect()}
    assert bad[(f"{ROOT}/A/B/C/D/minmax.csv", 2)] == [1013]
    assert bad[(f"{ROOT}/A/B/C/D/minmax.csv", 3)] == [1012]
    assert bad[(f"{ROOT}/A/B/C/D/nullid.csv", 2)] == [1015]
    assert (f"{ROOT}/A/B/C/D/ok.csv", 2) not in bad


EXTRACTS = [
    (1, "f1", 1, "BOOKED"),
    (1, "f2", 3, "DELIVERED"),
    (2, "f2", 2, "BOOKED"),
    (1, "f3", 2, "IN_TRANSIT"),
    (3, "f3", 5, None),
    (3, "f3", 5, None),
    (3, "f4", 6, None),
    (3, "f4", 4, "BOOKED"),
    (3, "f4", 4, "booked"),
    (2_000_000, "f1", 1, "BOOKED"),
    (2_000_000, "f4", 3, "BOOKED"),
    (2_000_000, "f5", 2, "LOST"),
]


def _extracts(spark):
    return spark.createDataFrame(
        [(k, f, datetime.datetime(2024, 1, d), s) for k, f, d, s in EXTRACTS],
        "shipment_id bigint, source_file string, extracted_at timestamp_ntz, status string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("order", [["f1", "f2", "f3", "f4", "f5"], ["f5", "f4", "f1", "f3", "f2"]])
def test_files_may_arrive_in_any_order(spark, order):
    rows, latest, history = _extracts(spark), _new_root(), _new_root()
    for i in (1, 3, 5, 5):
        arrived = rows.where(F.col("source_file").isin(order[:i]))
        state = shipment_jobs.upsert_latest(spark, arrived, latest, columns=["extracted_at", "status"])
        versions = shipment_jobs.update_status_history(spark, arrived, history)
    assert {r["shipment_id"]: r["status"] for r in state.collect()} == {
        1: "DELIVERED", 2: "BOOKED", 3: None, 2_000_000: "BOOKED"}
    day = lambda d: d and datetime.datetime(2024, 1, d)
    assert _rows(versions) == sorted([
        (1, "BOOKED", day(1), day(2), 1), (1, "IN_TRANSIT", day(2), day(3), 1), (1, "DELIVERED", day(3), None, 1),
        (2, "BOOKED", day(2), None, 1),
        (3, "booked", day(4), day(5), 1), (3, None, day(5), None, 2),
        (2_000_000, "BOOKED", day(1), day(2), 1), (2_000_000, "LOST", day(2), day(3), 1),
        (2_000_000, "BOOKED", day(3), None, 1)], key=repr)
    assert TableGroup(spark, history).read("applied_files").count() == 5


def test_recalled_files_leave_the_table_for_good(spark):
    rows, root = _extracts(spark), _new_root()
    columns = ["extracted_at", "status"]
    shipment_jobs.upsert_latest(spark, rows.where("source_file <> 'f5'"), root, columns=columns)
    recalled = spark.createDataFrame([("f2",), ("f5",)], "source_file string")
    for _ in range(2):
        shipment_jobs.recall_files(spark, rows, recalled, root, columns=columns)
        state = shipment_jobs.upsert_latest(spark, rows, root, columns=columns)
        assert {r["shipment_id"]: r["status"] for r in state.collect()} == {1: "IN_TRANSIT", 3: None, 2_000_000: "BOOKED"}
    day = lambda d: datetime.datetime(2024, 1, d)
    assert _rows(shipment_jobs.recall_effects(rows, recalled)) == [
        (1, day(3), day(2), "IN_TRANSIT"), (2, day(2), None, None), (2_000_000, day(3), day(3), "BOOKED")]


def test_a_changed_dictionary_changes_only_its_files(spark):
    zone = build_zone(spark)
    assert validation.changed_verdicts(zone, zone.dictionary).isEmpty()
    limit = F.when(F.col("column_name") == "kg", "99").otherwise(F.col("max_value"))
    changed = validation.changed_verdicts(zone, zone.dictionary.withColumn("max_value", limit))
    rows = {r["path"].rpartition("/")[2]: tuple(r[2:]) for r in changed.collect()}
    assert rows["ok.csv"] == (0, None, 1013, "kg") and rows["long.csv"] == (1014, "ref", 1013, "kg")
    assert "min.csv" not in rows and "json" not in rows


def test_a_file_rewrites_only_its_buckets(spark):
    root = _new_root()
    rows = _extracts(spark)
    shipment_jobs.update_status_history(spark, rows.where("source_file <> 'f5'"), root)
    before = TableGroup(spark, root).folders()
    shipment_jobs.update_status_history(spark, rows, root)
    after = TableGroup(spark, root).folders()
    assert {k for k in after if k[0] != "applied_files" and before[k] != after[k]} == {("extracts", "2"), ("history", "2")}


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def judged(spark):
    return landing_jobs.validate_zone(build_zone(spark), _new_root())


@pytest.mark.parametrize("write", [1, 3])
def test_validation_stopped_between_writes_leaves_nothing_half_done(spark, monkeypatch, judged, write):
    zone, root, done = build_zone(spark), _new_root(), []

    def stop(method):
        def run(*args, **kwargs):
            if len(done) == write:
                raise Stopped
            done.append(method)
            return method(*args, **kwargs)
        return run

    with monkeypatch.context() as patch:
        patch.setattr(TableGroup, "stage", stop(TableGroup.stage))
        patch.setattr(TableGroup, "publish", stop(TableGroup.publish))
        with pytest.raises(Stopped):
            landing_jobs.validate_zone(zone, root)
    again = landing_jobs.validate_zone(zone, root)
    for name, table in judged.items():
        assert _rows(again[name]) == _rows(table)
