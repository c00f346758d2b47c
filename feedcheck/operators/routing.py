"""Routing listed objects to feeds, and resolving each feed's data dictionary.

All operators here are narrow projections over the listing plus joins to small
metadata tables (dictionary, settings), which are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.functions.joins import checked_broadcast
from feedcheck.functions.text import (
    FAMILIES,
    NUMBER_PATTERN,
    WHOLE_NUMBER_PATTERN,
    iso_day_of_text,
    rule_text,
)

CODE_UNROUTABLE = 1001
CODE_EXTRA_COLUMN = 1002
CODE_MISSING_COLUMN = 1003
CODE_BLANK_COLUMN = 1004
CODE_NO_DICTIONARY = 1005
CODE_EMPTY_FILE = 1006
CODE_WRONG_TYPE = 1007
CODE_DUPLICATE_COLUMN = 1008
CODE_WRONG_FORMAT = 1009
CODE_NOT_ALLOWED = 1010
CODE_DENIED = 1011
CODE_BELOW_MIN = 1012
CODE_ABOVE_MAX = 1013
CODE_TOO_LONG = 1014
CODE_NULL = 1015
CODE_NOT_UNIQUE = 1016
CODE_BAD_FORMAT = 1017

# File formats whose rows the validator can read.
CHECKABLE_FORMATS = ("csv", "parquet")


def _path_parts(path: Column) -> tuple[Column, Column, Column]:
    """(feed candidate, file name, routable) of a listed object path."""
    segments = F.split(path, "/")
    n = F.size(segments)
    middle = F.when(n > 4, F.slice(segments, 4, n - 4)).otherwise(F.array().cast("array<string>"))
    feed = F.array_join(middle, "_")
    file_name = F.element_at(segments, -1)
    routable = feed.rlike(r"^[^_]+_[^_]+_[^_]+_[^_]+$") & file_name.contains(".")
    return feed, file_name, routable


def feed_of_path(path: Column) -> Column:
    """The feed a path routes to, or null when it names none."""
    feed, _, routable = _path_parts(path)
    return F.when(routable, feed)


def route_files(files: DataFrame) -> DataFrame:
    """Feed, file name and format of every listed object, or code 1001.

    ``scheme://bucket/A/B/C/D/name.ext``: the segments between the bucket and the
    file name are joined with ``_`` into the feed, which must split into exactly
    four non-empty tokens; the name must contain a dot. The format is the text
    after the last dot once one trailing ``.gz`` is removed, in lower case.
    """
    feed, file_name, routable = _path_parts(F.col("path"))
    unzipped = F.regexp_replace(file_name, r"(?i)\.gz$", "")
    file_format = F.lower(F.regexp_extract(unzipped, r"\.([^.]*)$", 1))
    return files.select(
        "path",
        F.when(routable, feed).alias("feed"),
        file_name.alias("file_name"),
        F.when(routable, file_format).alias("file_format"),
        F.when(routable, F.lit(0)).otherwise(F.lit(CODE_UNROUTABLE)).alias("code"),
    )


def expected_formats(settings: DataFrame) -> DataFrame:
    """``(feed, expected_format)`` from ``<feed>_FORMAT`` settings, value trimmed."""
    return (
        settings.where(F.col("setting_key").endswith("_FORMAT"))
        .select(
            F.expr("substring(setting_key, 1, length(setting_key) - 7)").alias("feed"),
            F.trim("setting_value").alias("expected_format"),
        )
        .dropDuplicates(["feed"])
    )


def check_file_format(routes: DataFrame, settings: DataFrame) -> DataFrame:
    """Routable files whose extension differs, ignoring case, from the feed's setting (1009)."""
    formats = checked_broadcast(expected_formats(settings))
    return (
        routes.where("code = 0")
        .join(formats, "feed")
        .where(F.lower("file_format") != F.lower("expected_format"))
        .select("path", "feed", "file_format", "expected_format", F.lit(CODE_WRONG_FORMAT).alias("code"))
    )


def normalize_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows with switched-off rules made null and defaults filled."""
    data_type = F.lower(rule_text(F.col("data_type")))
    max_length = F.trim(rule_text(F.col("max_length")))
    return dictionary.distinct().select(
        "feed",
        "column_name",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.when(data_type.isin(*FAMILIES), data_type).alias("data_type"),
        rule_text(F.col("data_format")).alias("data_format"),
        F.coalesce(F.col("nullable"), F.lit(True)).alias("nullable"),
        F.coalesce(F.col("is_unique"), F.lit(False)).alias("is_unique"),
        F.split(rule_text(F.col("allowed_values")), r"\|", -1).alias("allowed_values"),
        F.split(rule_text(F.col("denied_values")), r"\|", -1).alias("denied_values"),
        rule_text(F.col("min_value")).alias("min_value"),
        rule_text(F.col("max_value")).alias("max_value"),
        F.when(max_length.rlike(WHOLE_NUMBER_PATTERN), max_length.try_cast("int")).alias("max_length"),
    )


def checkable_files(routes: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    """``(path, feed, file_format)`` of files the validator judges row by row.

    Routable, in a readable format, with dictionary rows for the feed, and
    passing the format check.
    """
    feeds = checked_broadcast(dictionary.select("feed").distinct())
    flagged = check_file_format(routes, settings).select("path")
    return (
        routes.where(F.col("code") == 0)
        .where(F.col("file_format").isin(*CHECKABLE_FORMATS))
        .join(feeds, "feed", "left_semi")
        .join(flagged, "path", "left_anti")
        .select("path", "feed", "file_format")
    )


def resolve_dictionary(checkable: DataFrame, dictionary: DataFrame, normalized: DataFrame | None = None) -> DataFrame:
    """One row per checkable file and normalised dictionary row of its feed.

    ``normalized`` may pass the already normalised dictionary.
    """
    rules = checked_broadcast(normalize_dictionary(dictionary) if normalized is None else normalized)
    return checkable.join(rules, "feed").select(
        "path", "feed", "column_name", "ordinal", "data_type", "data_format", "nullable",
        "is_unique", "allowed_values", "denied_values", "min_value", "max_value", "max_length",
    )


def check_dictionary_defined(routes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Routable files whose feed has no dictionary rows (1005)."""
    feeds = checked_broadcast(dictionary.select("feed").distinct())
    return (
        routes.where("code = 0")
        .join(feeds, "feed", "left_anti")
        .select("path", "feed", F.lit(CODE_NO_DICTIONARY).alias("code"))
    )


def dictionary_coverage(routes: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    """Per feed: routable files, dictionary columns and the expected format."""
    files = routes.where("code = 0").groupBy("feed").agg(F.count("*").alias("files"))
    columns = dictionary.distinct().groupBy("feed").agg(F.count("*").alias("dictionary_columns"))
    formats = checked_broadcast(expected_formats(settings))
    return (
        files.join(columns, "feed", "full_outer")
        .join(formats, "feed", "left")
        .select(
            "feed",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("dictionary_columns", F.lit(0)).cast("bigint").alias("dictionary_columns"),
            "expected_format",
        )
    )


def lint_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary rules that are malformed or contradict each other.

    Problems: ``bad_type``, ``bad_min``, ``bad_max``, ``min_above_max``,
    ``bad_length`` and ``list_overlap``.
    """
    raw_type = rule_text(F.col("data_type"))
    data_type = F.lower(raw_type)
    min_v, max_v, length = (rule_text(F.col(c)) for c in ("min_value", "max_value", "max_length"))
    allowed = F.split(rule_text(F.col("allowed_values")), r"\|", -1)
    denied = F.split(rule_text(F.col("denied_values")), r"\|", -1)
    ranged = data_type.isin("number", "date")

    def parses(v):
        return F.when(data_type == "number", v.rlike(NUMBER_PATTERN)).otherwise(iso_day_of_text(v).isNotNull())

    def as_number(v):
        return F.when(data_type == "number", F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))).otherwise(
            F.unix_date(iso_day_of_text(v)).cast("double")
        )

    lo, hi = as_number(min_v), as_number(max_v)
    trimmed_length = F.trim(length)
    problems = F.array(
        F.when(raw_type.isNotNull() & ~data_type.isin(*FAMILIES), F.lit("bad_type")),
        F.when(min_v.isNotNull() & ranged & ~parses(min_v), F.lit("bad_min")),
        F.when(max_v.isNotNull() & ranged & ~parses(max_v), F.lit("bad_max")),
        F.when(ranged & lo.isNotNull() & hi.isNotNull() & (lo > hi), F.lit("min_above_max")),
        F.when(
            length.isNotNull()
            & ~F.coalesce(
                trimmed_length.rlike(WHOLE_NUMBER_PATTERN) & (trimmed_length.try_cast("long") >= 0),
                F.lit(False),
            ),
            F.lit("bad_length"),
        ),
        F.when(
            F.coalesce(F.size(F.array_intersect(allowed, denied)) > 0, F.lit(False)), F.lit("list_overlap")
        ),
    )
    return (
        dictionary.distinct()
        .select("feed", "column_name", F.explode(F.array_compact(problems)).alias("problem"))
        .distinct()
    )
