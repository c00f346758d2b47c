"""A dimension from made-up carrier files, one of which is rejected."""

import tempfile

from feedcheck.operators.landing import LandingZone
from feedcheck.plans.dimension_jobs import load_dimension
from test_landing_verdicts import DICT_SCHEMA

FEED, FOLDER = "A_B_C_D", "s3://bucket/A/B/C/D"
FILES = {
    "20240131": ["1,fast  ,AIR", "2,slow,SEA"],
    "20240229": ["1,fast,AIR", "2,slow,sea", "3,new,AIR"],
    "20240331": ["1,FAST,AIR", "3,new,AIR"],
}
RULES = [(FEED, "code", None, "number", None, False, True, None, None, None, None, None, 1),
         (FEED, "name", None, "text", None, True, False, None, None, None, None, None, 2),
         (FEED, "mode", None, "text", None, True, False, "AIR|SEA", None, None, None, None, 3)]


def zone_of(spark, days):
    lines = [(f"{FOLDER}/c_{d}.csv", i, line) for d in days for i, line in enumerate(["code,name,mode", *FILES[d]], 1)]
    return LandingZone(
        spark, spark.createDataFrame([(f"{FOLDER}/c_{d}.csv",) for d in days], "path string"),
        spark.createDataFrame(lines, "path string, line_no int, line string"), spark.createDataFrame([], "source_file string"),
        spark.createDataFrame(RULES, DICT_SCHEMA), spark.createDataFrame([], "setting_key string, setting_value string"))


def test_rejected_files_change_nothing(spark):
    text = ", ".join(f"{c} string" for c in (
        "file_config_name", "output_table", "transformation", "dependent_transformation", "null_columns", "primary_columns",
        "source_table", "output_columns", "output_file", "run_order"))
    configs = spark.createDataFrame([(FEED, "dim", "clean", None, None, "code", FEED, "code,name,mode", None, None)], text)
    text = ", ".join(f"{c} string" for c in (
        "transformation", "command", "existing_format", "logic", "dependent_column", "output_column", "required_format", "run_order"))
    mappings = spark.createDataFrame([("clean", "EXPR", None, "initcap(trim(name))", "name", "name", None, None),
                                      ("clean", "PIVOT", None, "mode", "mode", "mode", None, None)], text)
    root = tempfile.mkdtemp(prefix="run-")
    for days in (["20240131"], list(FILES), list(FILES)):
        loaded = load_dimension(zone_of(spark, days), FEED, "dim", configs, mappings, root)
    rows = {(r["code"], r["name"], r["mode"], str(r["effective_from"]), str(r["effective_upto"])) for r in loaded["history"].collect()}
    assert rows == {("1", "Fast", "AIR", "2024-01-31", "None"), ("2", "Slow", "SEA", "2024-01-31", "2024-03-30"),
                    ("3", "New", "AIR", "2024-03-31", "None")}
    assert [(r["path"], r["code"]) for r in loaded["rejected"].collect()] == [(f"{FOLDER}/c_20240229.csv", 1010)]
    assert [r["command"] for r in loaded["skipped_mappings"].collect()] == ["PIVOT"]
