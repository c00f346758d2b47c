"""Validation of files where they lie, without tables prepared from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators import routing
from feedcheck.operators.landing import LandingZone
from feedcheck.plans.landing_jobs import validate_zone
from feedcheck.sources.folders import list_folder, numbered_lines, parquet_layouts, read_layout, with_readable_names
from feedcheck.sources.sinks import materialize

SOURCE = "source_file"


def validate_folder(spark: SparkSession, folder: str, prefix: str, dictionary: DataFrame, settings: DataFrame,
                    out_root: str) -> dict[str, DataFrame]:
    """Judge every file below ``folder`` that has no verdict yet; returns verdicts, findings and rejected files.

    A file's ``path`` is its place below the folder behind ``prefix`` (``s3://bucket/``), which also gives
    its feed. Only files that pass all checks on names and metadata are opened. A verdict depends on its
    own file alone: Parquet files are judged together only if their columns have the same names, types
    and order. Files named ``.parquet`` that are none count as files without rows.
    """
    files = listed = list_folder(spark, folder, prefix)
    checkable = routing.checkable_files(routing.route_files(files), dictionary, settings)
    filled = materialize(with_readable_names(checkable.join(files.where("size_bytes > 0"), "path")))
    lines = numbered_lines(filled.where("file_format = 'csv'"), "*.[cC][sS][vV]*")
    layouts = parquet_layouts(filled.where("file_format = 'parquet'"))
    result = {}
    for schema, members in layouts[1:]:
        paths = spark.createDataFrame(members, "path string, file string").select("path")
        own = files.join(paths, "path")
        files = materialize(files.join(paths, "path", "left_anti"))
        rows = read_layout(spark, schema, members, SOURCE, listed)
        result = validate_zone(LandingZone(spark, own, lines.limit(0), rows, dictionary, settings, SOURCE), out_root)
    if layouts:
        rows = read_layout(spark, *layouts[0], SOURCE, listed)
    else:
        rows = spark.createDataFrame([], f"{SOURCE} string")
    if layouts[1:] and files.isEmpty():
        return result
    return validate_zone(LandingZone(spark, files, lines, rows, dictionary, settings, SOURCE), out_root)
