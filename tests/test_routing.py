"""Routing listed paths to feeds and normalising the dictionary."""

from feedcheck.operators import routing


def test_route_files_edge_cases(spark):
    root = "s3://bucket"
    paths = {
        f"{root}/A/B/C/D/ok.csv": ("A_B_C_D", "csv", 0),
        f"{root}/A_B/C/D/ok.csv": ("A_B_C_D", "csv", 0),
        f"{root}/A/B/C/D/ok.2024.csv": ("A_B_C_D", "csv", 0),
        f"{root}/A/B/C/D/ok.csv.GZ": ("A_B_C_D", "csv", 0),
        f"{root}/A/B/C/D/ok.CSV": ("A_B_C_D", "csv", 0),
        f"{root}/A/B/C/ok.csv": (None, None, 1001),
        f"{root}/A_1/B/C/D/ok.csv": (None, None, 1001),
        f"{root}/A/B/C/D/noext": (None, None, 1001),
        f"{root}/ok.csv": (None, None, 1001),
    }
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r["path"]: (r["feed"], r["file_format"], r["code"]) for r in routing.route_files(files).collect()}
    assert got == paths


def test_normalize_dictionary_switches_rules_off(spark):
    rows = [("F", "c", "", "Number", None, None, None, "na", "NULL", " ", "20", "A|B", 1)]
    schema = ("feed string, column_name string, comments string, data_type string, data_format string, "
              "nullable boolean, is_unique boolean, allowed_values string, min_value string, max_value string, "
              "max_length string, denied_values string, ordinal int")
    # the same rule twice: a repeated row yields one rule
    d = routing.normalize_dictionary(spark.createDataFrame(rows * 2, schema)).collect()
    assert len(d) == 1
    r = d[0]
    assert r["data_type"] == "number" and r["nullable"] is True and r["is_unique"] is False
    assert r["allowed_values"] is None and r["min_value"] is None and r["max_value"] is None
    assert r["max_length"] == 20 and r["denied_values"] == ["A", "B"]


def test_lint_dictionary(spark):
    schema = ("feed string, column_name string, comments string, data_type string, data_format string, "
              "nullable boolean, is_unique boolean, allowed_values string, min_value string, max_value string, "
              "max_length string, denied_values string, ordinal int")
    rows = [
        ("F", "a", "", "money", None, True, False, "na", "na", "na", "na", None, 1),
        ("F", "b", "", "number", None, True, False, "na", "5", "abc", "-1", None, 2),
        ("F", "c", "", "date", None, True, False, "X|Y", "2024-02-01", "2024-01-01", "na", "Y", 3),
    ]
    got = {(r["column_name"], r["problem"]) for r in routing.lint_dictionary(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("a", "bad_type"), ("b", "bad_max"), ("b", "bad_length"), ("c", "min_above_max"),
                   ("c", "list_overlap")}
