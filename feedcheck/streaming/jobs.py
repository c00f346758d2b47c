"""Structured Streaming jobs for arrivals: listings, shipment extracts and snapshots.

Each job reads a folder of arriving Parquet files with the file source and
writes through ``foreachBatch`` into versioned or batch-partitioned tables.
Progress lives in the stream's checkpoint folder; writes are keyed by batch
id (a replayed batch overwrites its own output), so a restart neither loses
nor repeats an arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.functions.joins import checked_broadcast
from feedcheck.operators import routing
from feedcheck.operators.shipments import first_versions
from feedcheck.sources.sinks import VersionedTable, path_exists


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def _committed(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    if not path_exists(spark, root):
        return None
    df = spark.read.parquet(root)
    return df.where(F.col("batch_id") < before) if before is not None else df


# -- feed arrivals per hour ------------------------------------------------------------

def feed_arrivals_hourly(spark: SparkSession, listing_folder: str, schema: T.StructType,
                         checkpoint: str, out_root: str, files_per_batch: int = 1) -> DataFrame:
    """Files and bytes per feed and hour of ``modified_at`` while the listing streams in.

    A complete-mode aggregation: the state holds one row per feed and hour, and
    every batch writes the full table as a new version.
    """
    stream = read_arrivals(spark, listing_folder, schema, files_per_batch)
    counts = (
        stream.select(
            "path", "size_bytes",
            F.date_trunc("hour", F.col("modified_at")).cast("timestamp_ntz").alias("window_start"),
            routing.feed_of_path(F.col("path")).alias("feed"),
        )
        .groupBy("feed", "window_start")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    table = VersionedTable(spark, out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch)

    _run(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return table.read()


# -- first arrival of each shipment ------------------------------------------------------

def first_arrivals(spark: SparkSession, extract_folder: str, schema: T.StructType, checkpoint: str,
                   out_root: str, columns: list[str], files_per_batch: int = 1) -> DataFrame:
    """Emit each shipment once, from the first batch in which its id appears.

    Per batch: the earliest row of each id in the batch (a partially aggregated
    reduction), minus ids already emitted by earlier batches. The emitted
    table itself is the set of seen ids; a replayed batch only sees batches
    before it, so replays emit the same rows.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = first_versions(batch, columns=columns)
        seen = _committed(spark, out_root, before=batch_id)
        if seen is not None:
            ids = firsts.select("shipment_id")
            already = seen.select("shipment_id").join(checked_broadcast(ids), "shipment_id", "left_semi")
            firsts = firsts.join(already, "shipment_id", "left_anti")
        _write_batch(firsts, out_root, batch_id)

    stream = read_arrivals(spark, extract_folder, schema, files_per_batch)
    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(out_root).drop("batch_id")


# -- rule violations per booking hour ---------------------------------------------------

def violations_hourly(spark: SparkSession, extract_folder: str, schema: T.StructType, rule_flags: list,
                      checkpoint: str, out_root: str, event_time: str = "booked_at",
                      files_per_batch: int = 1) -> DataFrame:
    """Violations per event hour, column and rule, counted as rows stream in.

    ``rule_flags`` are ``(column_name, rule, violated Column)`` triples. Event
    time is the booking time, so a row extracted weeks late updates an old
    window: the aggregation keeps every window (no watermark drops late rows)
    and each batch writes the complete table as a new version.
    """
    stream = read_arrivals(spark, extract_folder, schema, files_per_batch)
    flagged = F.array_compact(F.array(*[
        F.when(violated, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, violated in rule_flags
    ]))
    counts = (
        stream.where(F.col(event_time).isNotNull())
        .select(F.date_trunc("hour", F.col(event_time)).cast("timestamp_ntz").alias("window_start"),
                F.explode(flagged).alias("v"))
        .groupBy("window_start", F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"))
        .agg(F.count("*").alias("violations"))
    )
    table = VersionedTable(spark, out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(batch)

    _run(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return table.read()


# -- verdicts as files arrive -------------------------------------------------------------

def verdicts_on_arrival(spark: SparkSession, listing_folder: str, schema: T.StructType, zone_for, checkpoint: str,
                        out_root: str, files_per_batch: int = 1) -> DataFrame:
    """Judge each arriving path once, with the batch validation of ``zone_for(files)``.

    ``zone_for`` builds a landing zone restricted to the given listing rows;
    paths judged by earlier batches are skipped.
    """
    from feedcheck.operators import validation
    from feedcheck.sources.sinks import materialize

    def sink(batch: DataFrame, batch_id: int) -> None:
        files = batch
        seen = _committed(spark, out_root, before=batch_id)
        if seen is not None:
            files = files.join(seen.select("path"), "path", "left_anti")
        files = materialize(files)
        verdicts = validation.verdicts(zone_for(files))
        _write_batch(verdicts, out_root, batch_id)

    stream = read_arrivals(spark, listing_folder, schema, files_per_batch)
    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(out_root).drop("batch_id")


# -- history as snapshots arrive ----------------------------------------------------------

def history_on_arrival(spark: SparkSession, snapshot_folder: str, schema: T.StructType, history: DataFrame,
                       checkpoint: str, out_root: str, date_col: str = "snapshot_date",
                       files_per_batch: int = 1) -> DataFrame:
    """Keep a type-2 history up to date while the files of full snapshots arrive.

    The history after each snapshot date is a table of its own, so its commit also records that the
    date is merged. When more files of a date arrive, the date is merged anew, with all of its rows,
    into the history of the date before it, and so are the dates after it. A replayed batch does the
    same again; no date counts twice and no late file is left out.
    """
    from feedcheck.operators.history import merge_snapshot, with_record_hash
    from feedcheck.plans.history_jobs import seed_history, snapshot_dates

    received = f"{out_root}/received"

    def history_after(day) -> VersionedTable:
        return VersionedTable(spark, f"{out_root}/history/{day}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, received, batch_id)
        rows = spark.read.parquet(received)
        first = rows.where(F.col("batch_id") == batch_id).agg(F.min(date_col)).first()[0]
        rows = rows.drop("batch_id")
        current, days = with_record_hash(seed_history(history, rows.drop(date_col))), snapshot_dates(rows, date_col)
        for day in days:
            if first is None or day < first:
                current = history_after(day).read()
            else:
                snapshot = rows.where(F.col(date_col) == F.lit(day)).drop(date_col)
                current = history_after(day).write(merge_snapshot(current, snapshot, day))

    stream = read_arrivals(spark, snapshot_folder, schema, files_per_batch)
    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    if not path_exists(spark, received):
        return with_record_hash(history)
    return history_after(snapshot_dates(spark.read.parquet(received), date_col)[-1]).read()
