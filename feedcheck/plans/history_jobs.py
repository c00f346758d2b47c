"""History jobs: merge snapshots into a type-2 history table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators import history as h
from feedcheck.sources.table_group import Folders, TableGroup


def seed_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The stored history with columns that only the snapshots have added as nulls."""
    missing = [c for c in h.business_columns(snapshots) if c not in history.columns]
    types = dict(snapshots.dtypes)
    for c in missing:
        history = history.withColumn(c, F.lit(None).cast(types[c]))
    return history


def empty_history(snapshot: DataFrame) -> DataFrame:
    """A history of the snapshot's columns without any version."""
    return snapshot.limit(0).withColumns({c: F.lit(None).cast("date") for c in (h.FROM, h.UPTO)})


def _stage(table: TableGroup, rows: DataFrame) -> Folders:
    part = F.when(F.col(h.UPTO).isNull(), "open").otherwise("closed")
    return table.stage(rows.withColumn("part", part), "history", "part")


def start_history(spark: SparkSession, history: DataFrame, root: str, untracked: tuple[str, ...] = ()) -> TableGroup:
    """A history table below ``root`` with the rows of ``history``, open and closed ones apart."""
    table = TableGroup(spark, root)
    rows = h.with_record_hash(history, untracked).select(*h.business_columns(history), h.FROM, h.UPTO, h.HASH)
    table.publish(_stage(table, rows))
    return table


def merge_into(table: TableGroup, snapshot: DataFrame, day: datetime.date, untracked: tuple[str, ...] = (),
               also: Folders | None = None) -> None:
    """Merge one snapshot into a history table, new or not, and publish the staged folders ``also`` in the same step.

    Only open versions are read and written again; those that end are added to the closed ones. The old
    state stays current until the new one is published.
    """
    current = table.read("history", ["open"])
    if current is None:
        current = empty_history(snapshot)
    merged = h.merge_snapshot(current, snapshot, day, untracked)
    table.publish(_stage(table, merged), also or {}, replaced=[("history", "open")])


def snapshot_dates(snapshots: DataFrame, date_col: str = "snapshot_date") -> list[datetime.date]:
    """The distinct snapshot dates, ascending (one value per delivered snapshot)."""
    return [r[0] for r in snapshots.select(date_col).distinct().orderBy(date_col).collect()]


def replay_snapshots(
    spark: SparkSession,
    history: DataFrame,
    snapshots: DataFrame,
    table_root: str,
    date_col: str = "snapshot_date",
    untracked: tuple[str, ...] = (),
) -> DataFrame:
    """Merge every snapshot date in ascending order, writing the history after each merge.

    Each merge reads what the previous one wrote, so the plan of a step never grows with the number of
    earlier steps. Changes in ``untracked`` columns open no version.
    """
    table = start_history(spark, seed_history(history, snapshots), table_root, untracked)
    for day in snapshot_dates(snapshots, date_col):
        merge_into(table, snapshots.where(F.col(date_col) == F.lit(day)).drop(date_col), day, untracked)
    table.drop_replaced()
    return table.read("history")
