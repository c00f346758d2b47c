"""Row rules of the data dictionary, evaluated in one pass per source.

CSV files: every data line is paired with the rule list of its file (one small
array per file, broadcast after a size check), the cells that carry a rule are
exploded, and one aggregation keyed by ``(path, column_name)`` counts the
violations of all rules at once. Partial aggregation happens before the
shuffle, so a file holding a large share of the lines costs no single task
more than its input split. Uniqueness needs the values themselves and gets
its own two-level aggregation over only the columns declared unique.

Typed (Parquet) rows: the rules are turned into ``count_if`` expressions on
the driver (the dictionary is metadata) and evaluated in one aggregation.

Both paths produce the same *rule statistics* table: one row per file and
ruled column with its rule parameters, counts and violation counts; the
individual checks are projections of it.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.functions.joins import checked_broadcast
from feedcheck.functions.text import (
    NUMBER,
    NUMBER_PATTERN,
    date_of_text,
    iso_day_of_text,
    matches_format,
    number_of_text,
)
from feedcheck.operators import routing
from feedcheck.sources.sinks import materialize

RULE_FIELDS = (
    "data_type", "data_format", "nullable", "is_unique", "allowed_values", "denied_values",
    "min_value", "max_value", "max_length",
)
# Bounds parsed once per rule (not per cell) and carried with each CSV cell.
BOUND_FIELDS = ("min_num", "max_num", "min_day", "max_day")
CELL_FIELDS = RULE_FIELDS + BOUND_FIELDS
COUNT_FIELDS = (
    "non_null", "numbers", "dates", "v_type", "v_allowed", "v_denied", "v_length", "v_null",
    "v_min", "v_max", "v_format",
)

# Rule name, status code and the statistics column holding its violations, in
# the order a verdict reports them.
VALUE_RULES = (
    ("allowed", routing.CODE_NOT_ALLOWED, "v_allowed"),
    ("min", routing.CODE_BELOW_MIN, "v_min"),
    ("max", routing.CODE_ABOVE_MAX, "v_max"),
    ("length", routing.CODE_TOO_LONG, "v_length"),
    ("denied", routing.CODE_DENIED, "v_denied"),
    ("not_null", routing.CODE_NULL, "v_null"),
    ("unique", routing.CODE_NOT_UNIQUE, "v_unique"),
    ("format", routing.CODE_BAD_FORMAT, "v_format"),
)


def bound_number(bound: Column) -> Column:
    return F.when(bound.rlike(NUMBER_PATTERN), bound.try_cast("double"))


def bound_day(bound: Column) -> Column:
    return iso_day_of_text(bound)


def rule_active(rule: str) -> Column:
    """When a rule of a statistics row is on (and, for bounds, parses in its family)."""
    dt = F.col("data_type")
    if rule == "allowed":
        return F.col("allowed_values").isNotNull()
    if rule == "denied":
        return F.col("denied_values").isNotNull()
    if rule == "length":
        return F.col("max_length").isNotNull()
    if rule == "not_null":
        return ~F.col("nullable")
    if rule == "unique":
        return F.col("is_unique")
    if rule == "format":
        return F.col("data_format").isNotNull()
    if rule == "type":
        return dt.isNotNull()
    if rule in ("min", "max"):
        bound = F.col("min_value" if rule == "min" else "max_value")
        parses = F.when(dt == "number", bound_number(bound).isNotNull()).when(
            dt == "date", bound_day(bound).isNotNull()
        )
        return bound.isNotNull() & F.coalesce(parses, F.lit(False))
    raise ValueError(rule)


# ---------------------------------------------------------------------------
# CSV files


def _format_checks(rules: DataFrame) -> list[tuple[str | None, str]]:
    """Distinct (data_type, data_format) pairs of the dictionary; metadata-sized."""
    rows = rules.where(F.col("data_format").isNotNull()).select("data_type", "data_format").distinct().collect()
    return [(r["data_type"], r["data_format"]) for r in rows]


def _format_ok(value: Column, pairs: list[tuple[str | None, str]]) -> Column:
    expr = None
    for data_type, pattern in pairs:
        cond = F.col("data_format") == F.lit(pattern)
        cond = cond & (F.col("data_type").isNull() if data_type is None else F.col("data_type") == F.lit(data_type))
        ok = matches_format(value, data_type if data_type in ("date", "number") else None, pattern)
        expr = F.when(cond, ok) if expr is None else expr.when(cond, ok)
    return F.lit(True) if expr is None else expr.otherwise(F.lit(True))


def csv_rule_cells(zone, files: DataFrame | None = None, only_unique: bool = False) -> DataFrame:
    """``(path, column_name, value, <rule fields>)`` for every data line and ruled column.

    Each data line is joined to its file's header layout (one row per file)
    and to its feed's rule list (one small row per feed, broadcast); the rules
    of columns the header holds then yield one cell each, valued from the
    first position holding the column's name.

    ``files`` optionally restricts the checkable CSV files (one ``path`` column);
    ``only_unique`` keeps only the columns declared unique. Otherwise every
    data line also yields one marker cell with a null ``column_name``, so the
    same aggregation counts each file's data lines.
    """
    layouts = zone.file_layouts if files is None else file_layouts(zone, files)
    feed_rules = checked_broadcast(feed_rule_lists(zone))

    def applies(r):
        holds = F.array_contains(F.col("header"), r["column_name"])
        return (holds & r["is_unique"]) if only_unique else holds

    cells = F.transform(
        F.filter("rules", applies),
        lambda r: F.struct(
            r["column_name"].alias("column_name"),
            F.get(F.col("fields"), F.array_position(F.col("header"), r["column_name"]).cast("int") - 1).alias("value"),
            *[r[f].alias(f) for f in CELL_FIELDS],
        ),
    )
    if not only_unique:
        element = feed_rules.schema["rules"].dataType.elementType
        marker = F.struct(
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("value"),
            *[F.lit(None).cast(element[f].dataType).alias(f) for f in CELL_FIELDS],
        )
        cells = F.concat(cells, F.array(marker))
    lines = zone.data_lines(layouts.select("path"))
    joined = lines.join(checked_broadcast(layouts), "path").join(feed_rules, "feed", "left")
    joined = joined.withColumn("rules", F.coalesce("rules", F.array().cast(feed_rules.schema["rules"].dataType)))
    return joined.select("path", "line_no", F.inline(cells))


def feed_rule_lists(zone) -> DataFrame:
    """``(feed, rules)``: each feed's normalised rules, bounds parsed once per rule."""
    ruled = zone.rules.select(
        "feed", "column_name", *RULE_FIELDS,
        F.when(F.col("data_type") == "number", bound_number(F.col("min_value"))).alias("min_num"),
        F.when(F.col("data_type") == "number", bound_number(F.col("max_value"))).alias("max_num"),
        F.when(F.col("data_type") == "date", bound_day(F.col("min_value"))).alias("min_day"),
        F.when(F.col("data_type") == "date", bound_day(F.col("max_value"))).alias("max_day"),
    )
    return ruled.groupBy("feed").agg(F.collect_list(F.struct("column_name", *CELL_FIELDS)).alias("rules"))


def file_layouts(zone, files: DataFrame | None) -> DataFrame:
    """``(path, feed, header)`` of checkable CSV files that have a header line."""
    checkable = zone.checkable_csv
    if files is not None:
        checkable = checkable.join(files.select("path"), "path", "left_semi")
    layouts = zone.headers.select("path", "header").join(checkable.select("path", "feed"), "path")
    return materialize(layouts)


def with_cell_values(cells: DataFrame) -> DataFrame:
    """Cells with their text read once as a number (``num``) and as a date (``day``).

    Each is null when the text fails the family's test; every rule then
    compares these columns instead of re-parsing the text.
    """
    value = F.col("value")
    return cells.withColumns({"num": number_of_text(value), "day": date_of_text(value)})


def csv_violation_flags(value: Column, format_pairs) -> dict[str, Column]:
    """Boolean violation flag per rule for one CSV cell (null-safe: false when off).

    Expects the ``num`` and ``day`` columns of ``with_cell_values``.
    """
    dt = F.col("data_type")
    present = value.isNotNull()
    number, day = F.col("num"), F.col("day")
    flags = {
        "v_allowed": present & F.col("allowed_values").isNotNull() & ~F.array_contains("allowed_values", value),
        "v_denied": present & F.array_contains("denied_values", value),
        "v_length": F.char_length(value) > F.col("max_length"),
        "v_null": ~present,
        "v_min": F.when(dt == "number", number < F.col("min_num")).when(dt == "date", day < F.col("min_day")),
        "v_max": F.when(dt == "number", number > F.col("max_num")).when(dt == "date", day > F.col("max_day")),
        "v_format": present & F.col("data_format").isNotNull() & ~_format_ok(value, format_pairs),
        "v_type": present & F.when(dt == "number", number.isNull()).when(dt == "date", day.isNull()),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def csv_rule_stats(zone, files: DataFrame | None = None, only: str | None = None) -> DataFrame:
    """Rule statistics of checkable CSV files (see module docstring), of all rules or ``only`` one."""
    pairs = _format_checks(zone.rules)
    cells = with_cell_values(csv_rule_cells(zone, files, only_unique=only == "unique"))
    value = F.col("value")
    flags = csv_violation_flags(value, pairs)
    if only is not None:
        counted = {column for name, _, column in VALUE_RULES if name == only}
        flags = {name: flag if name in counted else F.lit(False) for name, flag in flags.items()}
    counts = cells.groupBy("path", "column_name").agg(
        F.count("*").alias("cells"),
        F.count(value).alias("non_null"),
        F.count("num").alias("numbers"),
        F.count("day").alias("dates"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
    )
    # Small (files x columns) and read twice below: written once so the pass over
    # the lines runs once.
    counts = materialize(counts)
    if only in (None, "unique"):
        unique = csv_unique_violations(csv_rule_cells(zone, files, only_unique=True))
    else:
        unique = zone.spark.createDataFrame([], "path string, column_name string, v_unique long")
    checkable = zone.checkable_csv
    if files is not None:
        checkable = checkable.join(files.select("path"), "path", "left_semi")
    base = routing.resolve_dictionary(checkable, zone.dictionary, zone.rules).join(
        zone.first_positions, ["path", "column_name"])
    stats = base.join(counts, ["path", "column_name"], "left").join(unique, ["path", "column_name"], "left")
    stats = stats.fillna(0, subset=list(COUNT_FIELDS) + ["v_unique"])
    found = (
        F.when(F.col("non_null") == 0, F.lit(None))
        .when(F.col("numbers") == F.col("non_null"), F.lit("number"))
        .when(F.col("dates") == F.col("non_null"), F.lit("date"))
        .otherwise(F.lit("text"))
    )
    stats = stats.withColumn("found", found).withColumn("file_format", F.lit("csv"))
    lines = counts.where(F.col("column_name").isNull()).select("path", F.col("cells").alias("data_rows"))
    file_rows = checkable.join(lines, "path", "left").select(
        "path", "feed", F.lit("csv").alias("file_format"), F.coalesce("data_rows", F.lit(0)).alias("data_rows")
    )
    return stats.unionByName(file_rows, allowMissingColumns=True)


def surplus_copies(values: DataFrame, keys: list[str]) -> DataFrame:
    """``v_unique`` for each of ``keys``: values of the column ``value`` minus the different ones among them.

    Only hashes of 8 bytes are shuffled for all values. Those whose hash occurs once differ from all others;
    the rest, few in a column that is nearly unique, are compared in full. Keys without copies may be missing.
    """
    kind = values.schema["value"].dataType
    # Both zeros count as one value, but their hashes differ.
    hashed = F.xxhash64(*keys, F.col("value") + 0.0 if _is_floating(kind) else F.col("value"))
    values = values.where(F.col("value").isNotNull()).select(*keys, "value", hashed.alias("_hash"))
    repeated = materialize(values.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash"))
    per_value = values.join(checked_broadcast(repeated), "_hash", "left_semi").groupBy(*keys, "value").agg(F.count("*").alias("n"))
    return per_value.groupBy(*keys).agg((F.sum("n") - F.count("*")).alias("v_unique"))


def csv_unique_violations(cells: DataFrame) -> DataFrame:
    """Surplus non-null copies per file and unique column."""
    return surplus_copies(cells.where("is_unique").select("path", "column_name", "value"), ["path", "column_name"])


# ---------------------------------------------------------------------------
# Typed rows


def type_family(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                              T.DoubleType, T.DecimalType)):
        return "number"
    if isinstance(data_type, (T.StringType, T.CharType, T.VarcharType)):
        return "text"
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    return "other"


def _is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def _parse_number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(NUMBER, text):
        return None
    return float(text)


def _parse_day(text: str | None) -> datetime.date | None:
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def typed_row_flags(schema: T.StructType, rule: dict) -> dict[str, Column]:
    """Per-row violation flags of one dictionary rule over a typed column.

    Keys are ``allowed, min, max, length, denied, not_null, format``; rules
    that are off or do not apply to the column's family are left out.
    """
    name = rule["column_name"]
    field = schema[name]
    c = F.col(f"`{name}`")
    family = type_family(field.dataType)
    dt = rule["data_type"]
    text = c if family == "text" else c.cast("string")
    flags: dict[str, Column] = {}
    if rule["allowed_values"] is not None:
        flags["allowed"] = c.isNotNull() & ~text.isin(*rule["allowed_values"])
    if rule["denied_values"] is not None:
        flags["denied"] = c.isNotNull() & text.isin(*rule["denied_values"])
    if rule["max_length"] is not None and family == "text":
        flags["length"] = F.char_length(c) > F.lit(rule["max_length"])
    if not rule["nullable"]:
        flags["not_null"] = c.isNull()
    for kind, bound_text in (("min", rule["min_value"]), ("max", rule["max_value"])):
        if dt == "number" and family == "number":
            bound = _parse_number(bound_text)
            if bound is not None:
                beyond = (c < F.lit(bound)) if kind == "min" else (c > F.lit(bound))
                if _is_floating(field.dataType):
                    beyond = beyond | F.isnan(c)
                flags[kind] = beyond
        elif dt == "date" and family == "date":
            bound = _parse_day(bound_text)
            if bound is not None:
                day = F.to_date(c)
                flags[kind] = (day < F.lit(bound)) if kind == "min" else (day > F.lit(bound))
    fmt = rule["data_format"]
    if fmt is not None and family == "text":
        flags["format"] = c.isNotNull() & ~matches_format(c, None if dt == "text" else dt, fmt)
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def typed_rule_expressions(schema: T.StructType, rule: dict) -> dict[str, Column]:
    """``count`` / ``count_if`` aggregates of one dictionary rule over a typed column."""
    name = rule["column_name"]
    c = F.col(f"`{name}`")
    family = type_family(schema[name].dataType)
    dt = rule["data_type"]
    zero = F.lit(0).cast("bigint")
    flags = typed_row_flags(schema, rule)
    out = {"non_null": F.count(c), "numbers": zero, "dates": zero}
    out["v_type"] = F.count(c) if (dt is not None and dt != family) else zero
    for key in ("allowed", "denied", "length", "min", "max", "format"):
        out[f"v_{key}"] = F.count_if(flags[key]) if key in flags else zero
    out["v_null"] = F.count_if(c.isNull())
    return out


def typed_rule_stats(typed_rows: DataFrame, rules: list[dict], group_cols: list[str]) -> DataFrame:
    """Rule statistics of typed rows grouped by ``group_cols`` (empty: the whole table).

    ``rules`` are normalised dictionary rows (as dicts) for columns present in
    ``typed_rows``. All rules are evaluated in one aggregation; uniqueness gets
    a two-level aggregation per unique column.
    """
    schema = typed_rows.schema
    aggs, layout = [], []
    for i, rule in enumerate(rules):
        exprs = typed_rule_expressions(schema, rule)
        fields = []
        for key, expr in exprs.items():
            alias = f"r{i}_{key}"
            aggs.append(expr.alias(alias))
            fields.append(F.col(alias).cast("bigint").alias(key))
        family = type_family(schema[rule["column_name"]].dataType)
        layout.append(F.struct(F.lit(rule["column_name"]).alias("column_name"), F.lit(family).alias("found"), *fields))
    if not rules:
        return None
    grouped = typed_rows.groupBy(*group_cols) if group_cols else typed_rows.groupBy()
    aggs.append(F.count("*").alias("group_rows"))
    stats = grouped.agg(*aggs).select(*group_cols, "group_rows", F.inline(F.array(*layout)))
    unique_parts = []
    for rule in rules:
        if rule["is_unique"]:
            c = F.col(f"`{rule['column_name']}`")
            summary = surplus_copies(typed_rows.select(*group_cols, c.alias("value")), group_cols)
            unique_parts.append(summary.withColumn("column_name", F.lit(rule["column_name"])))
    if unique_parts:
        unique = unique_parts[0]
        for part in unique_parts[1:]:
            unique = unique.unionByName(part)
        stats = stats.join(unique, [*group_cols, "column_name"], "left")
    else:
        stats = stats.withColumn("v_unique", F.lit(None).cast("bigint"))
    return stats.fillna(0, subset=["v_unique"])


def typed_rule_stats_for_files(zone) -> DataFrame | None:
    """Rule statistics of checkable Parquet files, one group per source file."""
    parquet = zone.checkable.where("file_format = 'parquet'")
    feeds = [r["feed"] for r in parquet.select("feed").distinct().collect()]
    present = set(zone.typed_columns)
    parts = []
    for feed in feeds:
        rules = [r.asDict() for r in zone.rules.where(F.col("feed") == feed).collect() if r["column_name"] in present]
        if not rules:
            continue
        files = checked_broadcast(
            parquet.where(F.col("feed") == feed).select(F.col("path").alias(zone.source_column)), within=zone.checkable)
        rows = zone.typed_rows.join(files, zone.source_column, "left_semi")
        stats = materialize(
            typed_rule_stats(rows, rules, [zone.source_column]).withColumnRenamed(zone.source_column, "path"))
        # Files with no rows still get their rules, with zero violations.
        base = (
            parquet.where(F.col("feed") == feed)
            .join(checked_broadcast(zone.rules.where(F.col("feed") == feed), within=zone.rules), "feed")
            .where(F.col("column_name").isin(*present))
            .join(zone.first_positions, ["path", "column_name"])
        )
        full = base.join(stats, ["path", "column_name"], "left").withColumn(
            "found", F.coalesce("found", F.lit(None).cast("string"))
        )
        full = full.fillna(0, subset=list(COUNT_FIELDS) + ["v_unique"])
        families = {c: type_family(zone.typed_rows.schema[c].dataType) for c in present}
        family_map = F.create_map(*[F.lit(x) for kv in families.items() for x in kv])
        full = full.withColumn("found", F.element_at(family_map, F.col("column_name")))
        full = full.withColumn("file_format", F.lit("parquet")).drop("group_rows")
        row_counts = stats.groupBy("path").agg(F.max("group_rows").alias("data_rows"))
        file_rows = parquet.where(F.col("feed") == feed).join(row_counts, "path", "left").select(
            "path", "feed", F.lit("parquet").alias("file_format"),
            F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
        )
        parts.append(full.unionByName(file_rows, allowMissingColumns=True))
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _only(rules: DataFrame, rule: str) -> DataFrame:
    """Dictionary rows on which ``rule`` is on, with all others switched off."""
    off = {"nullable": F.lit(True), "is_unique": F.lit(False)}
    fields = {"allowed": ["allowed_values"], "denied": ["denied_values"], "length": ["max_length"], "not_null": ["nullable"],
              "unique": ["is_unique"], "format": ["data_format", "data_type"], "min": ["min_value", "data_type"],
              "max": ["max_value", "data_type"]}[rule]
    types = {field.name: field.dataType for field in rules.schema}
    return rules.where(rule_active(rule)).withColumns(
        {name: off.get(name, F.lit(None).cast(types[name])) for name in RULE_FIELDS if name not in fields})


def check_rule(zone, rule: str) -> DataFrame:
    """``(path, column_name, violations, code)`` of one value rule; only feeds and columns that have it are read."""
    part = zone.with_rules(_only(zone.rules, rule))
    return check_rows(rule_stats(part, rule), rule)


def rule_stats(zone, only: str | None = None) -> DataFrame:
    """Rule statistics of every checkable file, CSV and Parquet.

    Besides one row per file and ruled column, every checkable file has one
    *file row* (null ``column_name``, all rules null) whose ``data_rows``
    counts its data lines or typed rows; rule filters never select it. With
    ``only`` one value rule, other violations aren't counted.
    """
    csv = csv_rule_stats(zone, only=only)
    typed = typed_rule_stats_for_files(zone)
    columns = ["path", "feed", "file_format", "column_name", "ordinal", "position", *RULE_FIELDS,
               *COUNT_FIELDS, "v_unique", "found", "data_rows"]
    csv = csv.select(*[F.col(c) for c in columns])
    if typed is None:
        return csv
    return csv.unionByName(typed.select(*columns))


def check_rows(stats: DataFrame, rule: str) -> DataFrame:
    """``(path, column_name, violations, code)`` of one value rule, zero rows included."""
    for name, code, column in VALUE_RULES:
        if name == rule:
            return stats.where(rule_active(rule)).select(
                "path", "column_name", F.col(column).cast("bigint").alias("violations"), F.lit(code).alias("code")
            )
    raise ValueError(rule)


def check_column_types(stats: DataFrame) -> DataFrame:
    """Columns whose values do not fit the declared family (1007)."""
    expected = F.col("data_type")
    csv_bad = (F.col("file_format") == "csv") & (expected != "text") & F.col("found").isNotNull() & (
        F.col("found") != expected
    )
    typed_bad = (F.col("file_format") != "csv") & (F.col("found") != expected)
    return stats.where(expected.isNotNull() & (csv_bad | typed_bad)).select(
        "path", "column_name", expected.alias("expected"), "found", F.lit(routing.CODE_WRONG_TYPE).alias("code")
    )


def findings(stats: DataFrame) -> DataFrame:
    """Every evaluated rule per file and column with its violation count and code.

    Adds rule ``type``: non-null values outside the declared family (CSV), or
    every non-null value when a typed column's family differs.
    """
    parts = [
        stats.where(rule_active(name)).select(
            "path", "column_name", F.lit(name).alias("rule"), F.col(column).cast("bigint").alias("violations"),
            F.lit(code).alias("code"), "ordinal", "position",
        )
        for name, code, column in VALUE_RULES
    ]
    parts.append(
        stats.where(rule_active("type")).select(
            "path", "column_name", F.lit("type").alias("rule"), F.col("v_type").cast("bigint").alias("violations"),
            F.lit(routing.CODE_WRONG_TYPE).alias("code"), "ordinal", "position",
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_rule_flags(schema: T.StructType, feed_rules: list[dict]) -> list[tuple[str, str, Column]]:
    """``(column_name, rule, violated)`` for every row rule that is on for a column of ``schema``."""
    present = set(schema.names)
    out = []
    for rule in feed_rules:
        if rule["column_name"] in present:
            for name, flag in typed_row_flags(schema, rule).items():
                out.append((rule["column_name"], name, flag))
    return out
