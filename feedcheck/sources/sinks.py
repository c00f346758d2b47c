"""Sinks: materialised intermediates, versioned tables and load ledgers.

Without a transactional table format, a table here is a folder of numbered
versions. A version becomes visible only once Spark's commit has written its
``_SUCCESS`` marker, so readers never see a half-written table and a failed
write leaves the previous version current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedcheck.session import checkpoint_root


_VERSION_PREFIX = "v"


def materialize(df: DataFrame) -> DataFrame:
    """Write a small, reused intermediate (one row per file or rule) and read it back.

    The table goes to a fresh folder below the shared ``spark.checkpoint.dir``,
    so it is computed once, survives lost executors, cuts lineage (plans that
    use it start from a plain file scan) and carries its written size, which
    bounds broadcast decisions without another job.
    """
    spark = df.sparkSession
    target = f"{checkpoint_root(spark)}/feedcheck/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders below ``root`` whose write has committed, by version number.

    Each attempt to write a version has a folder of its own, so what a failed one left is never in
    the way. Of two attempts that both committed, the first by name counts.
    """
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return {}
    versions: dict[int, str] = {}
    for name in sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()):
        number = name[len(_VERSION_PREFIX):].partition("-")[0]
        if name.startswith(_VERSION_PREFIX) and number.isdigit() and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            versions.setdefault(int(number), f"{root}/{name}")
    return versions


class VersionedTable:
    """A table stored as numbered, immutable versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def versions(self) -> list[int]:
        return sorted(committed_versions(self.spark, self.root))

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, version: int | None = None) -> DataFrame:
        folders = committed_versions(self.spark, self.root)
        if not folders:
            raise FileNotFoundError(f"no committed version below {self.root}")
        return self.spark.read.format(self.fmt).load(folders[max(folders) if version is None else version])

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return the written table.

        The previous version stays untouched and current until this write
        commits. Reading the result back cuts the lineage of ``df``.
        """
        number = max(self.versions(), default=0) + 1
        target = f"{self.root}/{_VERSION_PREFIX}{number:06d}-{uuid.uuid4().hex}"
        writer = df.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return self.spark.read.format(self.fmt).load(target)


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace a catalog table, keeping columns the old table had and the new rows lack."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        old = spark.table(name)
        df = df.unionByName(spark.createDataFrame([], old.schema), allowMissingColumns=True)
    df.write.format(fmt).mode("overwrite").saveAsTable(name)
