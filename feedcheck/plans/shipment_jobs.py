"""Tables of shipments that take extract files as they arrive, in any order.

The tables are kept in buckets of neighbouring keys. New files hold mostly new shipments, so they
touch few buckets, and only those are written again. The rows and the names of the applied files
are published together, so a stopped run applies no file twice and none by half.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcheck.functions.joins import checked_broadcast
from feedcheck.operators.shipments import latest_versions
from feedcheck.sources.sinks import materialize
from feedcheck.sources.table_group import TableGroup

#: Neighbouring keys in one bucket, and the number of buckets, whose folders the log names.
BUCKET_KEYS, BUCKETS = 1_000_000, 1024


def bucket_of(key: str) -> Column:
    return F.expr(f"cast(coalesce(pmod(`{key}` div {BUCKET_KEYS}, {BUCKETS}), 0) AS string)")


def apply_files(tables: TableGroup, rows: DataFrame, source: str, key: str, state: str,
                reduce: Callable[[DataFrame], DataFrame],
                derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Bring the rows of files not applied yet into the table ``state`` and all tables ``derived`` from it.

    ``reduce`` makes the table's rows from those of files. It must give the same result when it runs over
    its own output and more rows, and keep ``key``, a whole number.
    """
    for done in (tables.read("applied_files"), tables.read("recalled_files")):
        if done is not None:
            rows = rows.join(checked_broadcast(done), source, "left_anti")
    files = materialize(rows.select(source).distinct())
    if files.isEmpty():
        return
    new = materialize(reduce(rows.drop(source)).withColumn("bucket", bucket_of(key)))
    buckets = [r[0] for r in new.select("bucket").distinct().collect()]
    old = tables.read(state, buckets)
    new = new.drop("bucket")
    merged = new if old is None else reduce(old.unionByName(new))
    staged = [tables.stage(merged.withColumn("bucket", bucket_of(key)), state, "bucket")]
    for name, derive in (derived or {}).items():
        stored = tables.spark.read.parquet(*[x for folders in staged[0].values() for x in folders])
        staged.append(tables.stage(derive(stored).withColumn("bucket", bucket_of(key)), name, "bucket"))
    replaced = [(name, bucket) for name in (state, *(derived or {})) for bucket in buckets]
    tables.publish(*staged, tables.stage(files, "applied_files"), replaced=replaced)


def upsert_latest(spark: SparkSession, rows: DataFrame, state_root: str, key: str = "shipment_id",
                  version: str = "extracted_at", source: str = "source_file",
                  columns: list[str] | None = None) -> DataFrame:
    """The latest version of every key, after the files of ``rows`` that weren't applied before."""
    columns = columns or [c for c in rows.columns if c not in (key, source)]
    tables = TableGroup(spark, state_root)
    apply_files(tables, rows.select(source, key, *columns), source, key, "state",
                lambda x: latest_versions(x, key, version, columns))
    state = tables.read("state")
    return rows.select(key, *columns).limit(0) if state is None else state


def recall_files(spark: SparkSession, rows: DataFrame, recalled: DataFrame, state_root: str, key: str = "shipment_id",
                 version: str = "extracted_at", source: str = "source_file", columns: list[str] | None = None) -> None:
    """Take files back out of the table that ``upsert_latest`` keeps; later runs won't apply them.

    ``rows`` are those of all files. Buckets with rows of a ``recalled`` file are built again from the others,
    which restores the versions that it had replaced.
    """
    columns = columns or [c for c in rows.columns if c not in (key, source)]
    tables = TableGroup(spark, state_root)
    recalled = materialize(recalled.select(source).distinct())
    known = tables.read("recalled_files")
    gone = recalled if known is None else known.unionByName(recalled).distinct()
    applied, rows = tables.read("applied_files"), rows.withColumn("bucket", bucket_of(key))
    buckets = [r[0] for r in rows.join(checked_broadcast(recalled), source, "left_semi").select("bucket").distinct().collect()]
    kept = rows.where(F.col("bucket").isin(buckets)).join(checked_broadcast(gone), source, "left_anti")
    if applied is not None:
        kept = kept.join(checked_broadcast(applied), source, "left_semi")
    state = latest_versions(kept.select(key, *columns), key, version, columns).withColumn("bucket", bucket_of(key))
    tables.publish(tables.stage(state, "state", "bucket"), tables.stage(gone, "recalled_files"),
                   replaced=[("recalled_files", ""), *(("state", x) for x in buckets)])


def recall_effects(rows: DataFrame, recalled: DataFrame, key: str = "shipment_id", version: str = "extracted_at",
                   status: str = "status", source: str = "source_file") -> DataFrame:
    """What a recall does to each key with a row in a ``recalled`` file; those without any other row leave the table."""
    gone = checked_broadcast(recalled.select(source, F.lit(True).alias("_gone")).distinct())
    rows = rows.join(gone, source, "left").withColumn("_gone", F.coalesce("_gone", F.lit(False)))
    left = F.max(F.when(~F.col("_gone"), F.struct(version, status)))
    effects = rows.groupBy(key).agg(F.max("_gone").alias("_gone"), F.max(version).alias("old"), left.alias("new")).where("_gone")
    return effects.select(key, F.col("old").alias(f"old_{version}"), F.col(f"new.{version}").alias(f"new_{version}"),
                          F.col(f"new.{status}").alias(f"new_{status}"))


def status_versions(extracts: DataFrame, key: str, at: str, status: str) -> DataFrame:
    """``key, status, valid_from, valid_upto, extracts``: how long each status lasted, from one row per extract."""
    order = Window.partitionBy(key).orderBy(at)
    starts = F.coalesce(~F.lag(F.struct(status)).over(order).eqNullSafe(F.struct(status)), F.lit(True))
    numbered = extracts.withColumn("_starts", starts.cast("int")).withColumn("_version", F.sum("_starts").over(order))
    versions = numbered.groupBy(key, "_version").agg(
        F.max(status).alias("status"), F.min(at).alias("valid_from"), F.count("*").alias("extracts"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return versions.select(key, "status", "valid_from", following.alias("valid_upto"), "extracts")


def update_status_history(spark: SparkSession, rows: DataFrame, root: str, key: str = "shipment_id",
                          at: str = "extracted_at", status: str = "status", source: str = "source_file") -> DataFrame:
    """The status history of every key, after the files of ``rows`` that weren't applied before.

    A version lasts from its first extract to that of the next version, which has another status; the last
    one stays open. Where rows of one extract differ, the greatest status counts, and null is smallest.
    Late files split or join versions as if they had come in time.
    """
    tables = TableGroup(spark, root)
    apply_files(tables, rows.select(source, key, at, status), source, key, "extracts",
                lambda x: x.groupBy(key, at).agg(F.max(status).alias(status)),
                {"history": lambda x: status_versions(x, key, at, status)})
    history = tables.read("history")
    return status_versions(rows.select(key, at, status).limit(0), key, at, status) if history is None else history
