"""Verdicts of small landing zones: one file per status code, plus precedence cases.

Every file, path and value here is made up for the test.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from feedcheck.operators import rules, validation
from feedcheck.operators.landing import LandingZone

ROOT = "s3://test-landing"
HEADER = "id,mode,kg,ref,day"
BASE = ["1,AIR,1,ab,2024-01-02", "2,SEA,100,abcd,2024-01-03"]

DICT_SCHEMA = ("feed string, column_name string, comments string, data_type string, data_format string, "
               "nullable boolean, is_unique boolean, allowed_values string, min_value string, max_value string, "
               "max_length string, denied_values string, ordinal int")
DICTIONARY = [
    ("A_B_C_D", "id", "", "number", None, False, True, "na", "na", "na", "na", None, 1),
    ("A_B_C_D", "mode", "", "text", None, True, False, "AIR|SEA", "na", "na", "na", None, 2),
    ("A_B_C_D", "kg", "", "number", None, True, False, "na", "1", "100", "na", None, 3),
    ("A_B_C_D", "ref", "", "text", None, True, False, "na", "na", "na", "4", "VOID", 4),
    ("A_B_C_D", "day", "", "date", "yyyy-MM-dd", True, False, "na", "na", "na", "na", None, 5),
]
SETTINGS = [("A_B_C_D_FORMAT", "csv")]

# name -> (path suffix, header, data lines, expected code)
CASES = {
    "ok": ("A/B/C/D/ok.csv", HEADER, BASE, 0),
    "reordered": ("A/B/C/D/reordered.csv", "day,ref,kg,mode,id",
                  ["2024-01-02,ab,1,AIR,1", "2024-01-03,abcd,100,SEA,2"], 0),
    "nulls": ("A/B/C/D/nulls.csv", HEADER, ["1,,,,2024-01-02", BASE[1]], 0),
    "zeros_ref": ("A/B/C/D/zeros.csv", HEADER, ["1,AIR,1,007,2024-01-02", "2,SEA,100,007,2024-01-03"], 0),
    "joined_dir": ("A_B/C/D/joined.csv", HEADER, BASE, 0),
    "dotted": ("A/B/C/D/ok.2024.csv", HEADER, BASE, 0),
    "short_path": ("A/B/C/short.csv", HEADER, BASE, 1001),
    "bad_token": ("A_1/B/C/D/tok.csv", HEADER, BASE, 1001),
    "no_ext": ("A/B/C/D/noext", HEADER, BASE, 1001),
    "json": ("A/B/C/D/ok.json", HEADER, BASE, 1009),
    "no_dict": ("W/X/Y/Z/ok.csv", HEADER, BASE, 1005),
    "header_only": ("A/B/C/D/header_only.csv", HEADER, [], 1006),
    "blank_col": ("A/B/C/D/blank.csv", "id,,kg,ref,day", BASE, 1004),
    "dup_col": ("A/B/C/D/dup.csv", "id,id,kg,ref,day", BASE, 1008),
    "extra_col": ("A/B/C/D/extra.csv", HEADER + ",note", [b + ",x" for b in BASE], 1002),
    "renamed": ("A/B/C/D/renamed.csv", "ID,mode,kg,ref,day", BASE, 1002),
    "missing": ("A/B/C/D/missing.csv", "id,mode,kg,day", ["1,AIR,1,2024-01-02", "2,SEA,100,2024-01-03"], 1003),
    "bad_type": ("A/B/C/D/type.csv", HEADER, ["1,AIR,heavy,ab,2024-01-02", BASE[1]], 1007),
    "not_allowed": ("A/B/C/D/allowed.csv", HEADER, ["1,air,1,ab,2024-01-02", BASE[1]], 1010),
    "below_min": ("A/B/C/D/min.csv", HEADER, ["1,AIR,0,ab,2024-01-02", BASE[1]], 1012),
    "min_before_max": ("A/B/C/D/minmax.csv", HEADER, ["1,AIR,101,ab,2024-01-02", "2,SEA,0,abcd,2024-01-03"], 1012),
    "above_max": ("A/B/C/D/max.csv", HEADER, ["1,AIR,101,ab,2024-01-02", BASE[1]], 1013),
    "too_long": ("A/B/C/D/long.csv", HEADER, ["1,AIR,1,abcde,2024-01-02", BASE[1]], 1014),
    "denied": ("A/B/C/D/denied.csv", HEADER, ["1,AIR,1,VOID,2024-01-02", BASE[1]], 1011),
    "null_id": ("A/B/C/D/nullid.csv", HEADER, [",AIR,1,ab,2024-01-02", BASE[1]], 1015),
    "dup_id": ("A/B/C/D/dupid.csv", HEADER, ["1,AIR,1,ab,2024-01-02", "1,SEA,100,abcd,2024-01-03"], 1016),
    "bad_format": ("A/B/C/D/format.csv", HEADER, ["1,AIR,1,ab,2024-01-02 03:04:05", BASE[1]], 1017),
}


def build_zone(spark):
    files, lines = [], []
    for i, (suffix, header, data, _) in enumerate(CASES.values()):
        path = f"{ROOT}/{suffix}"
        files.append((path, 100 + i, datetime.datetime(2024, 1, 1), f"etag{i}"))
        for n, line in enumerate([header] + data, start=1):
            lines.append((path, n, line))
    # a zero-byte file: listed, no lines
    files.append((f"{ROOT}/A/B/C/D/empty.csv", 0, datetime.datetime(2024, 1, 1), "etag-empty"))
    files_df = spark.createDataFrame(files, "path string, size_bytes bigint, modified_at timestamp, etag string")
    lines_df = spark.createDataFrame(lines, "path string, line_no int, line string")
    typed = spark.createDataFrame([], "source_file string, id bigint")
    return LandingZone(spark, files_df, lines_df, typed, spark.createDataFrame(DICTIONARY, DICT_SCHEMA),
                       spark.createDataFrame(SETTINGS, "setting_key string, setting_value string"))


@pytest.fixture(scope="module")
def zone(spark):
    return build_zone(spark)


def test_every_case_gets_its_code(zone):
    got = {r["path"]: r["code"] for r in validation.verdicts(zone).collect()}
    for name, (suffix, _, _, code) in CASES.items():
        assert got[f"{ROOT}/{suffix}"] == code, name
    assert got[f"{ROOT}/A/B/C/D/empty.csv"] == 1006


def test_failing_column_is_reported(zone):
    got = {r["path"]: r["column_name"] for r in validation.verdicts(zone).collect()}
    assert got[f"{ROOT}/A/B/C/D/dup.csv"] == "id"
    assert got[f"{ROOT}/A/B/C/D/renamed.csv"] == "ID"
    assert got[f"{ROOT}/A/B/C/D/missing.csv"] == "ref"
    assert got[f"{ROOT}/A/B/C/D/type.csv"] == "kg"
    assert got[f"{ROOT}/A/B/C/D/blank.csv"] is None


def test_value_checks_count_each_row(zone):
    stats = rules.rule_stats(zone)
    allowed = {r["path"]: r["violations"] for r in rules.check_rows(stats, "allowed").collect()}
    assert allowed[f"{ROOT}/A/B/C/D/allowed.csv"] == 1
    assert allowed[f"{ROOT}/A/B/C/D/ok.csv"] == 0
    lengths = {r["path"]: r["violations"] for r in rules.check_rows(stats, "length").collect()}
    assert lengths[f"{ROOT}/A/B/C/D/zeros.csv"] == 0
    unique = {r["path"]: r["violations"] for r in rules.check_rows(stats, "unique").collect()}
    assert unique[f"{ROOT}/A/B/C/D/dupid.csv"] == 1


def test_findings_do_not_depend_on_partitioning(zone, spark):
    first = sorted(map(tuple, validation.landing_findings(zone).collect()))
    shuffled = LandingZone(spark, zone.files.repartition(5), zone.lines.repartition(7), zone.typed_rows,
                           zone.dictionary.repartition(3), zone.settings)
    second = sorted(map(tuple, validation.landing_findings(shuffled).collect()))
    assert first == second
