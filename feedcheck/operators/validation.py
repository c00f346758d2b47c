"""File verdicts: each listed file gets its first failing status code, or 0.

Every check yields small per-file finding rows; they are unioned with a
precedence and reduced per path with ``min(struct(precedence, sort_key, ...))``,
a partially aggregated reduction with no per-file grouping of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.functions.joins import checked_broadcast
from feedcheck.operators import landing, routing, rules
from feedcheck.sources.sinks import materialize

MESSAGES = {
    0: "file passed every check",
    1001: "path does not name a feed",
    1002: "column not in the data dictionary",
    1003: "dictionary column missing from the file",
    1004: "blank or unnamed header column",
    1005: "feed has no data dictionary",
    1006: "file has no data rows",
    1007: "column values do not fit the declared type",
    1008: "column name repeated in the header",
    1009: "file format differs from the expected format",
    1010: "value outside the allowed list",
    1011: "value on the denied list",
    1012: "value below the minimum",
    1013: "value above the maximum",
    1014: "value longer than the maximum length",
    1015: "null in a column that is not nullable",
    1016: "repeated value in a unique column",
    1017: "value does not match the declared format",
}

# Order in which the codes are reported; the first failing one is the verdict.
PRECEDENCE = (1001, 1009, 1005, 1006, 1004, 1008, 1002, 1003, 1007,
              1010, 1012, 1013, 1014, 1011, 1015, 1016, 1017)


def message_of(code_col) -> F.Column:
    mapping = F.create_map(*[F.lit(x) for kv in MESSAGES.items() for x in kv])
    return F.element_at(mapping, code_col)


def header_findings(zone) -> DataFrame:
    """``(path, code, sort_key, column_name)`` of every blank, repeated, extra or missing column.

    Small (one row per problem) and used twice by a validation run: to keep
    such files out of the value findings and as verdict candidates.
    """
    return (
        _candidate(landing.check_blank_columns(zone), routing.CODE_BLANK_COLUMN, None, None)
        .unionByName(_candidate(landing.check_duplicate_columns(zone), routing.CODE_DUPLICATE_COLUMN,
                                "first_ordinal", "column_name"))
        .unionByName(_candidate(landing.check_extra_columns(zone), routing.CODE_EXTRA_COLUMN, "ordinal", "column_name"))
        .unionByName(_candidate(landing.check_missing_columns(zone), routing.CODE_MISSING_COLUMN,
                                "ordinal", "column_name"))
    )


def empty_files(stats: DataFrame) -> DataFrame:
    """``(path, feed)`` of checkable files without data rows, from the file rows of rule statistics."""
    return stats.where(F.col("column_name").isNull() & (F.col("data_rows") == 0)).select("path", "feed")


def eligible_files(zone, stats: DataFrame | None = None, headers: DataFrame | None = None) -> DataFrame:
    """Checkable, non-empty files whose header has no problem.

    ``stats`` and ``headers`` may pass already computed rule statistics and
    header findings.
    """
    empty = landing.check_empty_files(zone) if stats is None else empty_files(stats)
    headers = header_findings(zone) if headers is None else headers
    return (
        zone.checkable.join(empty.select("path"), "path", "left_anti")
        .join(headers.select("path"), "path", "left_anti")
    )


def landing_findings(zone, stats: DataFrame | None = None, headers: DataFrame | None = None) -> DataFrame:
    """All rule findings of eligible files: ``(path, column_name, rule, violations, code)``."""
    stats = rules.rule_stats(zone) if stats is None else stats
    eligible = eligible_files(zone, stats, headers).select("path")
    return rules.findings(stats).join(eligible, "path", "left_semi")


def _candidate(df: DataFrame, code, sort_key, column) -> DataFrame:
    code_col = F.lit(code) if isinstance(code, int) else code
    return df.select(
        "path",
        code_col.cast("int").alias("code"),
        F.lit(None).cast("int").alias("sort_key") if sort_key is None else F.col(sort_key).cast("int").alias("sort_key"),
        F.lit(None).cast("string").alias("column_name") if column is None else F.col(column).alias("column_name"),
    )


def verdicts(zone, stats: DataFrame | None = None, headers: DataFrame | None = None) -> DataFrame:
    """``(path, feed, code, column_name, message)`` for every listed file."""
    stats = materialize(rules.rule_stats(zone)) if stats is None else stats
    headers = materialize(header_findings(zone)) if headers is None else headers
    routes = zone.routes
    unreadable = routes.where("code = 0").where(~F.col("file_format").isin(*routing.CHECKABLE_FORMATS))
    value_findings = landing_findings(zone, stats, headers).where("violations > 0 AND rule <> 'type'")
    candidates = [
        _candidate(routes.where("code <> 0"), routing.CODE_UNROUTABLE, None, None),
        _candidate(routing.check_file_format(routes, zone.settings), routing.CODE_WRONG_FORMAT, None, None),
        _candidate(unreadable, routing.CODE_WRONG_FORMAT, None, None),
        _candidate(routing.check_dictionary_defined(routes, zone.dictionary), routing.CODE_NO_DICTIONARY, None, None),
        _candidate(empty_files(stats), routing.CODE_EMPTY_FILE, None, None),
        headers,
        _candidate(
            rules.check_column_types(stats).join(stats.select("path", "column_name", "position"), ["path", "column_name"]),
            routing.CODE_WRONG_TYPE, "position", "column_name",
        ),
        _candidate(value_findings, F.col("code"), "ordinal", "column_name"),
    ]
    union = candidates[0]
    for part in candidates[1:]:
        union = union.unionByName(part)
    rank = F.create_map(*[F.lit(x) for i, c in enumerate(PRECEDENCE) for x in (c, i)])
    first = union.groupBy("path").agg(
        F.min(F.struct(F.element_at(rank, F.col("code")).alias("p"), "sort_key", "code", "column_name")).alias("f")
    )
    out = routes.select("path", "feed").join(first, "path", "left")
    code = F.coalesce(F.col("f.code"), F.lit(0))
    return out.select(
        "path", "feed", code.alias("code"), F.col("f.column_name").alias("column_name"),
        message_of(code).alias("message"),
    )


def verdict_summary(verdict_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Files and bytes per feed and status code."""
    return (
        verdict_rows.join(files.select("path", "size_bytes"), "path")
        .groupBy("feed", "code")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )


def blocking_rules(findings: DataFrame, routes: DataFrame) -> DataFrame:
    """Files judged by each rule of a feed, those that break it, and those that break nothing else."""
    broken = (F.col("violations") > 0).cast("int")
    # A file has no more findings than its dictionary has rules.
    problems = F.sum("broken").over(Window.partitionBy("path"))
    rows = findings.withColumn("broken", broken).withColumn("sole", F.col("broken") * (problems == 1).cast("int"))
    return rows.join(routes.select("path", "feed"), "path").groupBy("feed", "column_name", "rule").agg(
        F.count("*").alias("files"), F.sum("broken").alias("broken_files"), F.sum("sole").alias("sole_files"),
        F.sum("violations").alias("violations"))


def rule_trend(findings: DataFrame, files: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Violations of each rule of a feed by arrival day, with the files and rows checked.

    ``files`` has ``path, feed, modified_at``, and ``row_counts`` has ``path, data_rows``.
    """
    days = files.select("path", "feed", F.to_date("modified_at").alias("arrival_date")).join(row_counts, "path")
    return findings.join(days, "path").groupBy("feed", "arrival_date", "column_name", "rule").agg(
        F.count("*").alias("files"), F.sum("data_rows").alias("rows_checked"), F.sum("violations").alias("violations"))


def delivery_gaps(verdict_rows: DataFrame) -> DataFrame:
    """Longest runs of days for which a feed has no accepted file, by the dates in the files' names.

    Days count from the feed's first date to the last one of any feed. ``rejected_files`` are the feed's files
    of these days.
    """
    files = verdict_rows.where("feed IS NOT NULL").select("feed", "code", landing.business_date("path").alias("day"))
    days = files.where("day IS NOT NULL").groupBy("feed", "day").agg(
        F.count("*").alias("files"), F.count_if(F.col("code") == 0).alias("accepted"))
    last = days.agg(F.max("day").alias("last"))
    calendar = days.groupBy("feed").agg(F.min("day").alias("first")).join(F.broadcast(last)).select(
        "feed", F.explode(F.sequence("first", "last")).alias("day"))
    covered = F.coalesce(F.col("accepted") > 0, F.lit(False))
    earlier = F.count_if(covered).over(Window.partitionBy("feed").orderBy("day"))
    open_days = calendar.join(days, ["feed", "day"], "left").withColumn("run", earlier).where(~covered)
    return open_days.groupBy("feed", "run").agg(
        F.min("day").alias("gap_from"), F.max("day").alias("gap_upto"), F.coalesce(F.sum("files"), F.lit(0)).alias("rejected_files")
    ).drop("run")


def changed_verdicts(zone, proposed: DataFrame) -> DataFrame:
    """Files that get another verdict with the dictionary ``proposed``; nothing is published.

    Only files of feeds whose rules differ are judged, once with each dictionary.
    """
    new = routing.normalize_dictionary(proposed)
    differing = zone.rules.subtract(new).unionByName(new.subtract(zone.rules)).select("feed").distinct()
    files = materialize(zone.files.join(zone.routes.select("path", "feed"), "path").join(
        checked_broadcast(materialize(differing)), "feed", "left_semi").drop("feed"))

    def judged(dictionary: DataFrame, prefix: str) -> DataFrame:
        part = landing.LandingZone(zone.spark, files, zone.lines, zone.typed_rows, dictionary, zone.settings, zone.source_column)
        return verdicts(part).select("path", "feed", F.col("code").alias(f"{prefix}_code"),
                                     F.col("column_name").alias(f"{prefix}_column"))

    both = judged(zone.dictionary, "old").join(judged(proposed, "new").drop("feed"), "path")
    return both.where(~F.struct("old_code", "old_column").eqNullSafe(F.struct(
        F.col("new_code").alias("old_code"), F.col("new_column").alias("old_column"))))
