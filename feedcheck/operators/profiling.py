"""Profiling of accepted data: draft dictionary rules and per-file anomaly flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.functions.joins import checked_broadcast
from feedcheck.functions.text import is_date_text, is_number_text, number_of_text
from feedcheck.operators.landing import LandingZone
from feedcheck.sources.sinks import materialize

# Largest number of distinct values for which a column gets an allowed list.
MAX_ALLOWED_VALUES = 12


def suggest_rules(zone: LandingZone, accepted: DataFrame) -> DataFrame:
    """Family, numeric bounds, longest value, small value lists and null presence per feed column.

    Values are first reduced to distinct values per column (a partially
    aggregated shuffle); value lists are collected only for columns already
    known to have at most ``MAX_ALLOWED_VALUES`` distinct values.
    """
    files = zone.csv_files.join(accepted.select("path"), "path", "left_semi")
    rows = zone.parsed_rows().join(checked_broadcast(files), "path")
    distinct = rows.groupBy("feed", "column_name", "value").agg(F.count("*").alias("n"))
    v = F.col("value")
    summary = distinct.groupBy("feed", "column_name").agg(
        F.count(v).alias("distinct_values"),
        F.count_if(v.isNotNull() & ~is_number_text(v)).alias("not_numbers"),
        F.count_if(v.isNotNull() & ~is_date_text(v)).alias("not_dates"),
        F.min(number_of_text(v)).alias("min_number"),
        F.max(number_of_text(v)).alias("max_number"),
        F.max(F.char_length(v)).alias("max_length"),
        F.max(v.isNull()).alias("has_nulls"),
    )
    small = summary.where(F.col("distinct_values") <= MAX_ALLOWED_VALUES).select("feed", "column_name")
    lists = (
        distinct.where(v.isNotNull())
        .join(small, ["feed", "column_name"], "left_semi")
        .groupBy("feed", "column_name")
        .agg(F.array_sort(F.collect_list("value")).alias("allowed_values"))
    )
    family = (
        F.when(F.col("distinct_values") == 0, F.lit(None).cast("string"))
        .when(F.col("not_numbers") == 0, F.lit("number"))
        .when(F.col("not_dates") == 0, F.lit("date"))
        .otherwise(F.lit("text"))
    )
    out = summary.join(lists, ["feed", "column_name"], "left")
    return out.select(
        "feed", "column_name", family.alias("family"),
        F.when(family == "number", F.col("min_number")).alias("min_number"),
        F.when(family == "number", F.col("max_number")).alias("max_number"),
        F.col("max_length").cast("int").alias("max_length"),
        F.when(F.col("distinct_values") <= MAX_ALLOWED_VALUES,
               F.coalesce("allowed_values", F.array().cast("array<string>"))).alias("allowed_values"),
        F.coalesce("has_nulls", F.lit(False)).alias("has_nulls"),
    )


#: Least spread of each metric of a file: a tenth of its rows, and one cell in a hundred.
LEAST_SPREAD = {"log_rows": 0.1, "null_rate": 0.01, "violation_rate": 0.01}


def file_metrics(stats: DataFrame) -> DataFrame:
    """Per checkable CSV file: log of its data rows, null rate and rule-violation rate."""
    csv_stats = stats.where(F.col("file_format") == "csv")
    value_violations = (F.col("v_allowed") + F.col("v_min") + F.col("v_max") + F.col("v_length")
                        + F.col("v_denied") + F.col("v_format") + F.col("v_type"))
    per_file = csv_stats.where(F.col("column_name").isNotNull()).groupBy("path", "feed").agg(
        F.sum("non_null").alias("filled"), F.sum("v_null").alias("nulls"), F.sum(value_violations).alias("violations"),
    )
    rows = csv_stats.where(F.col("column_name").isNull()).select("path", "feed", "data_rows")
    m = rows.join(per_file, ["path", "feed"], "left").fillna(0, subset=["filled", "nulls", "violations"])
    cells = F.col("filled") + F.col("nulls")
    return m.select(
        "path", "feed",
        F.log1p(F.col("data_rows").cast("double")).alias("log_rows"),
        F.when(cells > 0, F.col("nulls") / cells).alias("null_rate"),
        F.when(F.col("filled") > 0, F.col("violations") / F.col("filled")).alias("violation_rate"),
        F.col("data_rows").alias("rows"),
    )


def anomalous_files(verdicts: DataFrame, stats: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Files whose metrics sit more than ``threshold`` robust z-scores from their feed's norm.

    The norm of a feed is learned from its accepted files: the median and the
    median absolute deviation (scaled by 1.4826) of each metric, computed with
    mergeable quantile summaries. Accepted files have no violations and often no
    nulls, so a metric has at least the spread of ``LEAST_SPREAD``: smaller
    differences than that are nothing unusual in a file of another day.
    """
    metrics = file_metrics(stats)
    long = metrics.select(
        "path", "feed",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
            for name in LEAST_SPREAD
        ])),
    ).where(F.col("value").isNotNull())
    accepted = long.join(verdicts.where("code = 0").select("path"), "path", "left_semi")
    medians = accepted.groupBy("feed", "metric").agg(
        F.percentile_approx("value", 0.5, 10_000).alias("median"), F.count("*").alias("baseline_files"))
    spread = (
        accepted.join(medians, ["feed", "metric"])
        .groupBy("feed", "metric")
        .agg(F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, 10_000).alias("mad"))
    )
    norm = medians.join(spread, ["feed", "metric"])
    least = F.create_map(*[F.lit(x) for pair in LEAST_SPREAD.items() for x in pair])
    score = F.abs(F.col("value") - F.col("median")) / F.greatest(F.col("mad") * 1.4826, F.element_at(least, F.col("metric")))
    return (
        long.join(checked_broadcast(norm), ["feed", "metric"])
        .select("path", "feed", "metric", "value", "median", F.col("mad"), score.alias("robust_z"), "baseline_files")
        .where(F.col("robust_z") > threshold)
    )


def column_references(cells: DataFrame, min_percent: int = 90) -> DataFrame:
    """Ordered pairs of columns of which the first has at least ``min_percent`` of its values in the second too.

    ``cells`` has ``feed, column_name, value``; nulls and repeated values don't count. Each value is reduced to the
    set of columns that have it, and these sets are counted before they are taken apart into pairs. So pairs
    are made once for each different set of columns, not for each value.
    """
    column = F.struct("feed", "column_name")
    sets = cells.where("value IS NOT NULL").groupBy("value").agg(F.sort_array(F.collect_set(column)).alias("columns"))
    sets = materialize(sets.groupBy("columns").agg(F.count("*").alias("n")))
    sizes = sets.select(F.explode("columns").alias("a"), "n").groupBy("a").agg(F.sum("n").alias("distinct_values"))
    pairs = sets.select("columns", F.explode("columns").alias("a"), "n").select("a", F.explode("columns").alias("b"), "n")
    shared = pairs.where("a <> b").groupBy("a", "b").agg(F.sum("n").alias("matched_values"))
    return shared.join(sizes, "a").where(F.col("matched_values") * 100 >= F.col("distinct_values") * min_percent).select(
        "a.feed", "a.column_name", F.col("b.feed").alias("ref_feed"), F.col("b.column_name").alias("ref_column"),
        "distinct_values", "matched_values")
