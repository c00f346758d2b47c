"""The landing zone as DataFrames: listed files, parsed headers and parsed data lines.

Raw text lines are parsed with built-in expressions. Per-file facts (routes,
header layouts) are small — one row per file — and are materialised once and
joined to the lines with a size-checked broadcast; above the bound the join
is a shuffle join whose hot partitions adaptive execution splits.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.functions.joins import checked_broadcast, spread_small
from feedcheck.functions.text import is_blank, parse_csv_header, parse_csv_line, split_csv_raw, strip_cr
from feedcheck.operators import routing
from feedcheck.sources.sinks import materialize


class LandingZone:
    """A listing, its raw lines, the typed rows of Parquet files and the metadata.

    ``typed_rows`` holds the rows of the Parquet files of the zone, each tagged
    with the listed object it came from in ``source_column``.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: DataFrame,
        lines: DataFrame,
        typed_rows: DataFrame,
        dictionary: DataFrame,
        settings: DataFrame,
        source_column: str = "source_file",
    ):
        self.spark = spark
        self.files = files
        self.lines = lines
        self.typed_rows = typed_rows
        self.dictionary = dictionary
        self.settings = settings
        self.source_column = source_column

    # -- routing and metadata -------------------------------------------------
    @cached_property
    def routes(self) -> DataFrame:
        return materialize(routing.route_files(self.files))

    @cached_property
    def rules(self) -> DataFrame:
        """The normalised dictionary, small and reused by every check."""
        return materialize(routing.normalize_dictionary(self.dictionary))

    @cached_property
    def checkable(self) -> DataFrame:
        return materialize(routing.checkable_files(self.routes, self.dictionary, self.settings))

    def with_rules(self, rules: DataFrame) -> LandingZone:
        """The same files judged by only these normalised rules, without the feeds that have none of them."""
        zone = LandingZone(self.spark, self.files, self.lines, self.typed_rows, self.dictionary, self.settings,
                           self.source_column)
        zone.routes, zone.rules = self.routes, materialize(rules)
        zone.checkable = materialize(self.checkable.join(checked_broadcast(zone.rules.select("feed").distinct()), "feed", "left_semi"))
        return zone

    def resolved(self) -> DataFrame:
        return routing.resolve_dictionary(self.checkable, self.dictionary, self.rules)

    @cached_property
    def file_layouts(self) -> DataFrame:
        """``(path, feed, header)`` of checkable CSV files with a header line."""
        from feedcheck.operators.rules import file_layouts

        return file_layouts(self, None)

    @cached_property
    def checkable_csv(self) -> DataFrame:
        """``(path, feed)`` of checkable CSV files."""
        return materialize(self.checkable.where("file_format = 'csv'").select("path", "feed"))

    @property
    def typed_columns(self) -> list[str]:
        return [c for c in self.typed_rows.columns if c != self.source_column]

    # -- CSV structure ----------------------------------------------------------
    @cached_property
    def csv_files(self) -> DataFrame:
        return self.routes.where("code = 0 AND file_format = 'csv'").select("path", "feed")

    @cached_property
    def headers(self) -> DataFrame:
        """``(path, feed, header)`` of routable CSV files that have a line 1."""
        first = self.lines.where(F.col("line_no") == 1).select("path", parse_csv_header(F.col("line")).alias("header"))
        return materialize(first.join(checked_broadcast(self.csv_files, within=self.routes), "path"))

    @cached_property
    def header_cells(self) -> DataFrame:
        """``(path, feed, ordinal, column_name)`` for every header cell, blanks included."""
        return self.headers.select(
            "path", "feed", F.posexplode("header").alias("pos", "column_name")
        ).select("path", "feed", (F.col("pos") + 1).alias("ordinal"), "column_name")

    @cached_property
    def file_columns(self) -> DataFrame:
        """``(path, feed, ordinal, column_name)`` of checkable files: non-blank CSV header
        cells, or the typed-row columns in table order for Parquet files."""
        csv = self.header_cells.where(~is_blank(F.col("column_name"))).join(
            checked_broadcast(self.checkable_csv.select("path"), within=self.checkable_csv), "path", "left_semi"
        )
        if not self.typed_columns:
            return csv
        layout = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"))
                           for i, c in enumerate(self.typed_columns, start=1)])
        typed = self.checkable.where("file_format = 'parquet'").select("path", "feed", F.inline(layout))
        return csv.unionByName(typed)

    @cached_property
    def first_positions(self) -> DataFrame:
        """``(path, column_name, position)``: the first position holding each name."""
        return self.file_columns.groupBy("path", "column_name").agg(F.min("ordinal").alias("position"))

    def data_lines(self, paths: DataFrame | None = None) -> DataFrame:
        """Non-empty lines after the header of routable CSV files, with parsed fields.

        Columns: ``path, line_no, line`` (carriage return removed), ``fields``
        (parsed) and ``field_count`` (before any padding or dropping).
        """
        clean = strip_cr(F.col("line"))
        lines = self.lines.where(F.col("line_no") > 1).select("path", "line_no", clean.alias("line"))
        lines = lines.where(F.col("line") != "")
        keep = self.csv_files.select("path") if paths is None else paths.select("path")
        lines = spread_small(lines.join(checked_broadcast(keep, within=self.routes), "path", "left_semi"),
                             source=self.lines)
        return lines.select(
            "path", "line_no", "line",
            parse_csv_line(F.col("line")).alias("fields"),
            F.size(split_csv_raw(F.col("line"))).alias("field_count"),
        )

    def parsed_rows(self) -> DataFrame:
        """One row per data line and header position of routable CSV files."""
        cells = F.transform(
            "header",
            lambda name, i: F.struct(
                (i + 1).alias("ordinal"), name.alias("column_name"), F.get(F.col("fields"), i).alias("value")
            ),
        )
        return (
            self.data_lines()
            .join(checked_broadcast(self.headers.select("path", "header"), within=self.headers), "path")
            .select("path", "line_no", F.inline(cells))
        )


# -- header checks ---------------------------------------------------------------

def check_blank_columns(zone: LandingZone) -> DataFrame:
    """Header cells that are empty or white space only (1004)."""
    return zone.header_cells.where(is_blank(F.col("column_name"))).select(
        "path", "ordinal", F.lit(routing.CODE_BLANK_COLUMN).alias("code")
    )


def check_duplicate_columns(zone: LandingZone) -> DataFrame:
    """Header names repeated in a file, compared in lower case (1008)."""
    return (
        zone.header_cells.where(~is_blank(F.col("column_name")))
        .groupBy("path", F.lower("column_name").alias("column_name"))
        .agg(F.count("*").alias("occurrences"), F.min("ordinal").alias("first_ordinal"))
        .where("occurrences > 1")
        .select("path", "column_name", "occurrences", "first_ordinal",
                F.lit(routing.CODE_DUPLICATE_COLUMN).alias("code"))
    )


def check_extra_columns(zone: LandingZone) -> DataFrame:
    """File columns absent from the feed's dictionary (1002)."""
    names = zone.rules.select("feed", "column_name")
    return zone.file_columns.join(checked_broadcast(names, within=zone.rules), ["feed", "column_name"], "left_anti").select(
        "path", "column_name", "ordinal", F.lit(routing.CODE_EXTRA_COLUMN).alias("code")
    )


def check_missing_columns(zone: LandingZone) -> DataFrame:
    """Dictionary columns the file does not have (1003)."""
    expected = zone.checkable.join(
        checked_broadcast(zone.rules.select("feed", "column_name", "ordinal"), within=zone.rules), "feed")
    present = zone.file_columns.select("path", "column_name").distinct()
    return expected.join(present, ["path", "column_name"], "left_anti").select(
        "path", "column_name", "ordinal", F.lit(routing.CODE_MISSING_COLUMN).alias("code")
    )


def check_empty_files(zone: LandingZone) -> DataFrame:
    """Checkable files without data rows (1006): no non-empty CSV line after the
    header, or no typed row from the Parquet file."""
    with_lines = zone.lines.where(F.col("line_no") > 1).where(strip_cr(F.col("line")) != "").select("path").distinct()
    csv_empty = zone.checkable.where("file_format = 'csv'").join(with_lines, "path", "left_anti")
    typed = zone.typed_rows.select(F.col(zone.source_column).alias("path")).distinct()
    parquet_empty = zone.checkable.where("file_format = 'parquet'").join(typed, "path", "left_anti")
    return csv_empty.unionByName(parquet_empty).select(
        "path", "feed", F.lit(routing.CODE_EMPTY_FILE).alias("code")
    )


# -- file-level reports ---------------------------------------------------------------

def header_layouts(zone: LandingZone) -> DataFrame:
    """Distinct header layouts per feed with the number of files using each."""
    return zone.headers.groupBy("feed", "header").agg(F.count("*").alias("files"))


def ragged_rows(zone: LandingZone) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    widths = zone.headers.select("path", F.size("header").alias("expected"))
    return (
        zone.data_lines()
        .join(checked_broadcast(widths, within=zone.headers), "path")
        .where(F.col("field_count") != F.col("expected"))
        .select("path", "line_no", F.col("field_count").alias("fields"), "expected")
    )


def file_row_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines, empty lines and distinct lines per text file, next to its listed size.

    Distinct lines use a two-level aggregation (per line text, then per file),
    so a file holding a large share of all lines is still spread over tasks.
    """
    clean = lines.select("path", strip_cr(F.col("line")).alias("line"))
    per_text = clean.groupBy("path", "line").agg(F.count("*").alias("n"))
    counts = per_text.groupBy("path").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("line") == "", F.col("n")).otherwise(0)).alias("empty_lines"),
        F.count("*").alias("distinct_lines"),
    )
    return counts.join(files.select("path", "size_bytes"), "path", "left").select(
        "path", F.col("lines").cast("bigint"), F.col("empty_lines").cast("bigint"),
        F.col("distinct_lines").cast("bigint"), "size_bytes",
    )


def feed_arrivals_daily(files: DataFrame) -> DataFrame:
    """Files and bytes per feed and arrival day (unroutable paths form a null feed)."""
    routed = routing.route_files(files).select("path", "feed")
    return (
        files.join(routed, "path")
        .groupBy("feed", F.to_date("modified_at").alias("arrival_date"))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )


def business_date(path: str) -> Column:
    """The date in a file's name: its first run of digits, if these are eight and form a real ``yyyyMMdd`` date."""
    name = F.element_at(F.split(path, "/"), -1)
    run = F.regexp_extract(name, r"([0-9]+)", 1)
    return F.when(F.length(run) == 8, F.to_date(F.try_to_timestamp(run, F.lit("yyyyMMdd"))))


def late_files(files: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Files modified more than ``max_lag_days`` after the business date in their name."""
    out = files.select(
        "path", business_date("path").alias("business_date"), F.col("modified_at").cast("timestamp_ntz").alias("modified_at")
    ).where(F.col("business_date").isNotNull())
    out = out.withColumn("lag_days", F.datediff(F.to_date("modified_at"), "business_date"))
    return out.where(F.col("lag_days") > max_lag_days)


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Non-empty contents (same etag) listed under two or more paths."""
    return (
        files.where("size_bytes > 0")
        .groupBy("etag")
        .agg(F.count("*").alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where("files > 1")
    )


def profile_landing_columns(zone: LandingZone) -> DataFrame:
    """Filled, null and distinct counts and value lengths per feed and CSV column."""
    rows = zone.parsed_rows().join(checked_broadcast(zone.csv_files, within=zone.routes), "path")
    per_value = rows.groupBy("feed", "column_name", "value").agg(F.count("*").alias("n"))
    return per_value.groupBy("feed", "column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("value_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
    )


def feed_rows(zone: LandingZone, columns: list[str], files: DataFrame) -> DataFrame:
    """Data lines of the given CSV files as a wide table of raw texts.

    ``files`` has a ``path`` column. Each requested column takes the value at
    the first header position holding its name (null when absent or empty);
    ``path`` and ``line_no`` are kept.
    """
    headers = zone.headers.join(files.select("path"), "path", "left_semi").select("path", "header")
    lines = zone.data_lines(files.select("path")).join(checked_broadcast(headers, within=zone.headers), "path")

    def cell(name):
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.get(F.col("fields"), pos - 1)

    return lines.select("path", "line_no", "header", *[cell(c).alias(c) for c in columns])
