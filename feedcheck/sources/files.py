"""Reading landed files directly (rather than their pre-split lines)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.sources.folders import LOOKUPS

READABLE = ("csv", "json", "parquet", "orc")


def scan_files(spark: SparkSession, paths: list[str], file_format: str) -> DataFrame:
    """Read files of one format with a header and inferred types, tagging each row with its file.

    Columns are matched by name: CSV files, which Spark reads by position, are read together only if their
    headers are equal. A column that one file lacks is null there, and one whose types differ is text.
    """
    fmt = file_format.lower()
    if fmt not in READABLE:
        raise ValueError(f"unsupported file format {file_format!r}")
    if fmt != "csv":
        return spark.read.format(fmt).load(paths).withColumn("source_file", F.col("_metadata.file_path"))
    reader = spark.read.format(fmt).option("header", True)
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(LOOKUPS) as pool:
        for path, columns in zip(paths, pool.map(lambda x: tuple(reader.load(x).columns), paths)):
            groups.setdefault(columns, []).append(path)
    typed = spark.read.format(fmt).options(header=True, inferSchema=True)
    parts = [typed.load(same).withColumn("source_file", F.col("_metadata.file_path")) for same in groups.values()]
    types: dict[str, set[str]] = {}
    for part in parts:
        for name, kind in part.dtypes:
            types.setdefault(name, set()).add(kind)
    parts = [part.withColumns({c: F.col(f"`{c}`").cast("string") for c in part.columns if len(types[c]) > 1}) for part in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw lines of text files as ``(path, line)``; compressed files are decompressed by extension."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
