"""Join helpers: broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a metadata-sized side may have to be broadcast. Every
# executor holds a copy, so the bound keeps it to a few tens of megabytes.
BROADCAST_MAX_ROWS = 200_000
# Largest planned size, in bytes, of a side broadcast on the optimizer's estimate.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def _estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` when it is an upper bound, else None.

    Scans report their file sizes, and filters, projections, aggregates,
    joins and unions never estimate below their true output; a generator
    (explode) can, so plans containing one are not trusted.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if "Generate" in plan.toString():
        return None
    return int(str(plan.stats().sizeInBytes()))


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, within: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven small, else ``df`` unchanged.

    The proof is, in order: a row count recorded when ``df`` (or the
    DataFrame ``within`` that it filters or projects) was materialised; the
    optimizer's size estimate when that is an upper bound; or a count, which
    runs a job. Beyond the bound the join stays a shuffle join, where adaptive
    execution splits skewed partitions (and still broadcasts at run time if the
    shuffled side turns out small).
    """
    n = getattr(df, "_feedcheck_rows", None)
    if n is None and within is not None:
        n = getattr(within, "_feedcheck_rows", None)
    if n is None:
        size = _estimated_bytes(df)
        if size is not None:
            return F.broadcast(df) if size <= BROADCAST_MAX_BYTES else df
        n = df.limit(max_rows + 1).count()
        df._feedcheck_rows = n
    return F.broadcast(df) if n <= max_rows else df


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise when a lookup table repeats a key, since a join would multiply rows."""
    repeated = df.groupBy(*keys).count().where("count > 1").limit(5).collect()
    if repeated:
        sample = ", ".join(str(tuple(r[k] for k in keys)) for r in repeated)
        raise ValueError(f"{what}: key repeated, rejected ({sample})")


def spread_small(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Round-robin a DataFrame over all cores when its input arrives in fewer partitions.

    A small input file is read as one split, which would put CPU-heavy
    per-row work (text parsing, rule evaluation) on a single core. Large
    inputs already have at least as many splits as cores and pass unchanged,
    so no shuffle is added at scale. ``source`` names the scan ``df`` is
    derived from; its split count is known from the file listing, without
    running any part of ``df``.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if (source if source is not None else df).rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
