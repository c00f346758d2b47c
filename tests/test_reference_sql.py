"""The reports that have reference SQL return exactly what DuckDB computes from it."""

import math
import os

import duckdb
import pytest

from feedcheck import queries
from feedcheck.reference_sql import REFERENCE_SQL

TABLES = ("landing_files", "landing_lines", "shipments", "data_dictionary", "app_settings",
          "currency_map", "carrier_snapshots", "carrier_history")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, name, size):
    folder = os.path.join(data_root, size)
    if not os.path.isdir(folder):
        pytest.skip(f"no {size} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted((tuple(_norm(v) for v in row) for row in con.execute(REFERENCE_SQL[name]).fetchall()),
                      key=repr)
    if name in ("normalize_shipment_currency", "shipment_freight_usd") and size == "odd":
        # this copy of the map repeats keys, which the report must reject
        with pytest.raises(ValueError):
            getattr(queries, name)(spark, folder)
        return
    got_df = getattr(queries, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
