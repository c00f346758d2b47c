"""Numbers rewritten between notations."""

import pytest

from feedcheck.functions.numbers import number_format
from feedcheck.operators.transform import derive_columns

CASES = {
    ("0.##", "#.##0,00"): {
        "1234.5": "1.234,50", "-0.0": "0,00", "007": "7,00", "-1234567.05": "-1.234.567,05", "0.1": "0,10",
        "123456789012345": "123.456.789.012.345,00", "1234567890123456": None, "12,5": None, "n/a": None, "1e3": None,
        " 5": None, "5\n": None, "1.": None, ".5": None, "1.234": None, "+1": None, "": None, None: None},
    ("#.##0,00", "0.##"): {"1.234,50": "1234.5", "0,00": "0", "-12,00": "-12", "1234,50": None, "1.23,00": None, "7": None},
    ("0.##", "000.0"): {"7": "007.0", "1.20": "001.2", "1.25": None, "1234.5": "1234.5"},
    ("0", "#,##0"): {"1000": "1,000", "999": "999", "1.0": None},
}


@pytest.mark.parametrize("formats", CASES)
def test_numbers_are_rewritten_without_rounding(spark, formats):
    rows = spark.createDataFrame([(x,) for x in CASES[formats]], "a string")
    mapping = {"command": "REFORMAT", "mapping_order": 1, "dependent_column": "a", "output_column": "b",
               "existing_format": formats[0], "required_format": formats[1]}
    assert dict(map(tuple, derive_columns(rows, [mapping]).collect())) == CASES[formats]


def test_dates_are_no_number_formats():
    assert number_format("dd/MM/yyyy") is None and number_format("#.##0.00") is None and number_format("0.###").most == 3
