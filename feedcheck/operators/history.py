"""Type-2 history of full snapshots, matched on a content hash of the whole row.

There is no business key: a changed row is one closed version plus one new
open version. Only open versions can change, so a merge is

* closed versions of the history, passed through untouched, plus
* one full outer join of the open versions with the snapshot (deduplicated by
  hash) on ``record_hash``: both sides -> unchanged, history only -> closed the
  day before the snapshot, snapshot only -> new open version.

The join key is a SHA-1, so both sides spread evenly over the shuffle, and
deduplicating the snapshot first keeps repeated rows from multiplying versions.
"""

from __future__ import annotations

import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.functions.hashing import BOOKKEEPING_COLUMNS, record_hash
from feedcheck.functions.joins import checked_broadcast
from feedcheck.operators.shipments import pick_one_per_key

FROM, UPTO, HASH = "effective_from", "effective_upto", "record_hash"


def business_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in BOOKKEEPING_COLUMNS]


def with_record_hash(df: DataFrame, untracked: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``record_hash`` (re)computed over its business columns other than ``untracked``."""
    return df.withColumn(HASH, record_hash(df, (*BOOKKEEPING_COLUMNS, *untracked)))


def align(history: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Give both sides the union of their business columns (missing ones as typed nulls).

    Column order: the history's business columns, then new snapshot columns.
    """
    h_cols = business_columns(history)
    s_cols = business_columns(snapshot)
    columns = h_cols + [c for c in s_cols if c not in h_cols]
    h_types = dict(history.dtypes)
    s_types = dict(snapshot.dtypes)
    for c in columns:
        if c not in h_types:
            history = history.withColumn(c, F.lit(None).cast(s_types[c]))
        if c not in s_types:
            snapshot = snapshot.withColumn(c, F.lit(None).cast(h_types[c]))
    return history, snapshot, columns


def _prepare(history: DataFrame, snapshot: DataFrame, untracked: tuple[str, ...] = ()):
    history, snapshot, columns = align(history, snapshot)
    h = with_record_hash(history.select(*columns, F.col(FROM).cast("date"), F.col(UPTO).cast("date")), untracked)
    s = with_record_hash(snapshot.select(*columns), untracked).dropDuplicates([HASH])
    return h, s, columns


def _output(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns, F.col(FROM).cast("date").alias(FROM), F.col(UPTO).cast("date").alias(UPTO), HASH)


def closed_rows(history: DataFrame, snapshot: DataFrame, day: datetime.date) -> DataFrame:
    """History rows whose content is not in the snapshot; open ones end the day before."""
    h, s, columns = _prepare(history, snapshot)
    out = h.join(s.select(HASH), HASH, "left_anti").withColumn(
        UPTO, F.coalesce(F.col(UPTO), F.date_sub(F.lit(day), 1))
    )
    return _output(out, columns)


def inserted_rows(history: DataFrame, snapshot: DataFrame, day: datetime.date) -> DataFrame:
    """Snapshot rows matching no open history version, as open versions from ``day``."""
    h, s, columns = _prepare(history, snapshot)
    open_hashes = h.where(F.col(UPTO).isNull()).select(HASH)
    out = s.join(open_hashes, HASH, "left_anti").select(
        *columns, F.lit(day).alias(FROM), F.lit(None).cast("date").alias(UPTO), HASH
    )
    return _output(out, columns)


def unchanged_rows(history: DataFrame, snapshot: DataFrame, day: datetime.date | None = None) -> DataFrame:
    """History rows, open or closed, whose content still occurs in the snapshot."""
    h, s, columns = _prepare(history, snapshot)
    return _output(h.join(s.select(HASH), HASH, "left_semi"), columns)


def merge_snapshot(history: DataFrame, snapshot: DataFrame, day: datetime.date,
                   untracked: tuple[str, ...] = ()) -> DataFrame:
    """The new history after merging a full snapshot taken on ``day`` (one join).

    A change in ``untracked`` columns alone, such as a load time, opens no new version: the row keeps
    the values it has there.
    """
    h, s, columns = _prepare(history, snapshot, untracked)
    closed = h.where(F.col(UPTO).isNotNull())
    open_ = h.where(F.col(UPTO).isNull()).select(
        *[F.col(c).alias(f"h_{c}") for c in columns], F.col(FROM).alias("h_from"), HASH, F.lit(True).alias("in_h")
    )
    snap = s.select(*[F.col(c).alias(f"s_{c}") for c in columns], HASH, F.lit(True).alias("in_s"))
    joined = open_.join(snap, HASH, "full_outer")
    in_h, in_s = F.coalesce("in_h", F.lit(False)), F.coalesce("in_s", F.lit(False))
    merged = joined.select(
        *[F.when(in_h, F.col(f"h_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in columns],
        F.when(in_h, F.col("h_from")).otherwise(F.lit(day)).alias(FROM),
        F.when(in_h & ~in_s, F.date_sub(F.lit(day), 1)).otherwise(F.lit(None).cast("date")).alias(UPTO),
        HASH,
    )
    return _output(closed, columns).unionByName(_output(merged, columns))


def as_of(history: DataFrame, day: datetime.date) -> DataFrame:
    """Versions valid on ``day`` (both ends inclusive; an open end is valid forever)."""
    d = F.lit(day)
    return history.where((F.col(FROM) <= d) & (F.col(UPTO).isNull() | (F.col(UPTO) >= d)))


def history_integrity(history: DataFrame, key: str = "carrier_code") -> DataFrame:
    """Keys whose history has several open versions, overlapping validity or inverted rows.

    Overlap is found with a sort by start date within each key: a row overlaps
    an earlier one when it starts on or before the greatest end seen so far
    (open ends count as unbounded). The window is partitioned by the key, whose
    rows number the versions of one entity.
    """
    far = F.lit(datetime.date(9999, 12, 31))
    valid = history.where(F.col(UPTO).isNull() | (F.col(UPTO) >= F.col(FROM)))
    w = Window.partitionBy(key).orderBy(FROM, F.coalesce(UPTO, far)).rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (
        valid.withColumn("prev_end", F.max(F.coalesce(F.col(UPTO), far)).over(w))
        .where(F.col("prev_end") >= F.col(FROM))
        .select(key).distinct().withColumn("problem", F.lit("overlap"))
    )
    per_key = history.groupBy(key).agg(
        F.count("*").alias("versions"),
        F.count_if(F.col(UPTO).isNull()).alias("open_versions"),
        F.count_if(F.col(UPTO) < F.col(FROM)).alias("inverted_rows"),
    )
    flags = per_key.select(
        key, "versions",
        F.explode(F.array_compact(F.array(
            F.when(F.col("open_versions") > 1, F.lit("multiple_open")),
            F.when(F.col("inverted_rows") > 0, F.lit("inverted")),
        ))).alias("problem"),
    )
    overlap_rows = overlaps.join(per_key.select(key, "versions"), key)
    return flags.unionByName(overlap_rows.select(key, "versions", "problem")).select(key, "problem", "versions")


def snapshot_changes(snapshots: DataFrame, date_col: str = "snapshot_date", key: str = "carrier_code") -> DataFrame:
    """Rows and keys added and removed between consecutive snapshot dates.

    Each snapshot's distinct hashes (and keys) are tagged with the next
    snapshot date; a join of consecutive pairs on ``(date, hash)`` then counts
    what appeared and vanished, with no per-date collection of rows.
    """
    hashed = with_record_hash(snapshots)
    dates = hashed.select(date_col).distinct()

    order = Window.orderBy(date_col)
    pairs = dates.select(date_col, F.lag(date_col).over(order).alias("prev_date"))
    following = pairs.where(F.col("prev_date").isNotNull()).select(
        F.col("prev_date").alias(date_col), F.col(date_col).alias("next_date")
    )

    def diff(cols: list[str], prefix: str) -> DataFrame:
        cur = hashed.select(date_col, *cols).distinct()
        prev = cur.join(checked_broadcast(following), date_col).select(
            F.col("next_date").alias(date_col), *cols
        )
        later = checked_broadcast(following.select(F.col("next_date").alias(date_col)))
        cur_after_first = cur.join(later, date_col, "left_semi")
        added = cur_after_first.join(prev, [date_col, *cols], "left_anti").groupBy(date_col).agg(
            F.count("*").alias(f"{prefix}_added"))
        removed = prev.join(cur, [date_col, *cols], "left_anti").groupBy(date_col).agg(
            F.count("*").alias(f"{prefix}_removed"))
        return added.join(removed, date_col, "full_outer")

    rows = diff([HASH], "rows")
    keys = diff([key], "carriers")
    base = following.select(F.col("next_date").alias(date_col))
    out = base.join(rows, date_col, "left").join(keys, date_col, "left")
    return out.select(
        date_col,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_added", "rows_removed", "carriers_added", "carriers_removed")],
    )


def valid_versions_for(facts: DataFrame, history: DataFrame, key: str, day_col: F.Column,
                       attributes: list[str]) -> DataFrame:
    """Each fact row with every history version of its key valid on its day.

    A fact without a valid version (or with a null key or day) appears once
    with null attributes. Adaptive execution broadcasts a small history, and
    otherwise splits the hot keys of the shuffle join.
    """
    versions = history.select(
        F.col(key).alias("_vkey"), F.col(FROM).alias("_vfrom"), F.col(UPTO).alias("_vupto"),
        *[F.col(a).alias(f"_v_{a}") for a in attributes],
    )
    facts = facts.withColumn("_day", day_col)
    cond = (
        (F.col(key) == F.col("_vkey"))
        & (F.col("_vfrom") <= F.col("_day"))
        & (F.col("_vupto").isNull() | (F.col("_vupto") >= F.col("_day")))
    )
    joined = facts.join(versions, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_v_{a}").alias(a) for a in attributes]).drop("_day")


#: Day number of a validity that never ends.
NO_END = 2**31 - 1


def _winning_runs(versions: pd.DataFrame) -> pd.DataFrame:
    """The runs of days of one key on which each version is the last one to have started."""
    found, below, day = [], [], 0

    def until(end: int) -> None:
        nonlocal day
        while below and day < end:
            start, last = below[-1]
            if last >= day:
                found.append((start, day, min(last, end - 1)))
                day = found[-1][2] + 1
            if last < end:
                below.pop()

    for start, last in versions.sort_values("_start")[["_start", "_end"]].itertuples(index=False):
        until(start)
        below.append((start, last))
        day = start
    until(NO_END + 1)
    runs = pd.DataFrame(found, columns=["_start", "_first", "_last"])
    runs.insert(0, "_key", versions["_key"].iloc[0])
    return runs


def repair_history(history: DataFrame, key: str = "carrier_code") -> DataFrame:
    """A history in which every key has at most one valid version a day.

    On each day the valid version that started last wins, then the one that ends last; a version that another
    one interrupts is split in two. Rows that end before they start, or have no start, are valid on no day.
    Of versions with one start only the longest can win, so a key never has more than one a day to compare.
    Keys without overlaps, most of them as a rule, keep their rows without that comparison.
    """
    columns = [c for c in business_columns(history) if c != key]
    end = F.coalesce(F.unix_date(UPTO), F.lit(NO_END))
    valid = history.withColumn("_start", F.unix_date(FROM)).withColumn("_end", end).where("_end >= _start")
    best = pick_one_per_key(valid, [key, "_start"], [F.col("_end")], ["_end", *columns])
    earlier = Window.partitionBy(key).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    best = best.withColumn("_overlap", F.coalesce(F.max("_end").over(earlier) >= F.col("_start"), F.lit(False)))
    best = best.withColumn("_overlap", F.max("_overlap").over(Window.partitionBy(key)))
    runs = best.where("_overlap").select(F.col(key).alias("_key"), "_start", "_end").groupBy("_key").applyInPandas(
        _winning_runs, f"_key {history.schema[key].dataType.simpleString()}, _start int, _first int, _last int")
    split = best.where("_overlap").join(runs.withColumnRenamed("_start", "_own"), F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("_start") == F.col("_own")))
    whole = best.where("NOT _overlap").withColumns({"_first": F.col("_start"), "_last": F.col("_end")})
    runs = whole.unionByName(split.select(*whole.columns))
    names = business_columns(history)
    return runs.select(*names, F.date_from_unix_date("_first").alias(FROM),
                       F.when(F.col("_last") < NO_END, F.date_from_unix_date("_last")).alias(UPTO))


def changed_columns(snapshots: DataFrame, columns: list[str], date_col: str = "snapshot_date",
                    key: str = "carrier_code") -> DataFrame:
    """Columns whose values differ between consecutive snapshots, for every key in both.

    A column's values at a date are those of all of the key's rows, null included. Every row counts for its
    own date and, as an old one, for the next, so one grouping compares all dates.
    """
    following = Window.orderBy(date_col)
    dates = snapshots.select(date_col).distinct().withColumns(
        {"_next": F.lead(date_col).over(following), "_first": F.lag(date_col).over(following).isNull()})
    uses = F.array(F.struct(F.when(~F.col("_first"), F.col(date_col)).alias("day"), F.lit(False).alias("old")),
                   F.struct(F.col("_next").alias("day"), F.lit(True).alias("old")))
    texts = [F.struct(F.col(c).cast("string").alias("value")).alias(c) for c in columns]
    rows = snapshots.join(checked_broadcast(dates), date_col).select(key, *texts, F.inline(uses)).where("day IS NOT NULL")
    sides = rows.groupBy("day", key).agg(
        F.countDistinct("old").alias("_sides"),
        *[F.sort_array(F.collect_set(F.when(F.col("old") == old, F.col(c)))).alias(f"{c}_{old}")
          for c in columns for old in (True, False)]).where("_sides = 2")

    def trimmed(values: Column) -> Column:
        return F.sort_array(F.array_distinct(F.transform(values, lambda x: F.rtrim(x["value"]))))

    changes = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_True").alias("old"),
                                          F.col(f"{c}_False").alias("new")) for c in columns]))
    return sides.select(F.col("day").alias(date_col), key, changes).where(~F.col("old").eqNullSafe(F.col("new"))).select(
        date_col, key, "column_name", trimmed(F.col("old")).eqNullSafe(trimmed(F.col("new"))).alias("trailing_space_only"),
        F.array_compact("old.value").alias("old_values"), F.array_compact("new.value").alias("new_values"))
