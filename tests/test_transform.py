"""Config-driven transformations on a small made-up feed."""

import datetime

from feedcheck.operators import transform


def test_apply_config(spark):
    rows = spark.createDataFrame(
        [("1", "1", "2024-01-02"), ("2", "100", "2024-01-03"), ("2", "100", "2024-01-03"), ("3", "x", "04/05/2024")],
        "id string, kg string, day string",
    )
    config = {"transformation": "clean", "null_columns": "note", "primary_columns": "id",
              "output_columns": "id, heavy, day_text, note"}
    mappings = [
        {"command": "EXPR", "logic": "try_cast(kg as double) * 1000", "output_column": "grams",
         "dependent_column": "kg", "mapping_order": 1, "existing_format": None, "required_format": None},
        {"command": "EXPR", "logic": "grams > 5000", "output_column": "heavy",
         "dependent_column": "grams", "mapping_order": 2, "existing_format": None, "required_format": None},
        {"command": "REFORMAT", "logic": None, "output_column": "day_text", "dependent_column": "day",
         "mapping_order": 2, "existing_format": "yyyy-MM-dd", "required_format": "dd/MM/yyyy"},
    ]
    out = transform.apply_config(rows, config, mappings)
    assert out.columns == ["id", "heavy", "day_text", "note"]
    got = sorted(map(tuple, out.collect()))
    assert got == [("1", False, "02/01/2024", None), ("2", True, "03/01/2024", None), ("3", None, None, None)]


def test_unknown_command_is_rejected(spark):
    import pytest

    rows = spark.createDataFrame([("1",)], "id string")
    with pytest.raises(ValueError):
        transform.apply_config(rows, {"transformation": "t", "null_columns": None, "primary_columns": None,
                                      "output_columns": None},
                               [{"command": "PIVOT", "output_column": "x", "mapping_order": 1}])


def test_run_order_puts_dependencies_first():
    cfgs = [
        {"transformation": "daily", "dependent_transformation": "clean", "config_order": 1, "output_table": "b"},
        {"transformation": "clean", "dependent_transformation": None, "config_order": 2, "output_table": "a"},
    ]
    assert [c["transformation"] for c in transform.run_order(cfgs)] == ["clean", "daily"]


def test_load_plan(spark):
    configs = spark.createDataFrame(
        [("F ", "out", None, None, "id", "src", " t1", "id", None, None),
         ("F", "other", None, None, None, "src", "t2", None, None, "x")],
        "file_config_name string, output_table string, dependent_transformation string, null_columns string, "
        "primary_columns string, source_table string, transformation string, output_columns string, "
        "output_file string, run_order string",
    )
    mappings = spark.createDataFrame(
        [("t1 ", "EXPR", None, "1", "a", "b", None, " 2"), ("t1", "PIVOT", None, "x", "a", "c", None, None)],
        "transformation string, command string, existing_format string, logic string, dependent_column string, "
        "output_column string, required_format string, run_order string",
    )
    got = {(r["file_config_name"], r["transformation"], r["config_order"], r["command"], r["mapping_order"],
            r["valid"]) for r in transform.load_plan(configs, mappings).collect()}
    assert got == {("F", "t1", 1, "EXPR", 2, True), ("F", "t1", 1, "PIVOT", 1, False),
                   ("F", "t2", 1, None, None, None)}
