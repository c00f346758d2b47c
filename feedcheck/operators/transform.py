"""Config-driven transformations: derive, reformat, add null columns, dedupe, project.

The configs and mappings are metadata: they are read once on the driver and
turned into ordinary DataFrame transformations (``withColumns`` per mapping
level, a keyed reduction for deduplication, a ``select`` for the layout), so
Catalyst sees one plan per output table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.functions.hashing import plain_text
from feedcheck.functions.numbers import number_format, reformat_number
from feedcheck.functions.text import parse_with_date_format, stripped, trimmed_order
from feedcheck.operators.shipments import pick_one_per_key

#: Format of numbers that name none: no marks between thousands, and up to 18 decimals after a point.
PLAIN_NUMBER = "0.##################"
KNOWN_COMMANDS = ("EXPR", "REFORMAT")


def clean_configs(configs: DataFrame) -> DataFrame:
    """Configs with names trimmed and ``config_order`` defaulted to 1."""
    return configs.select(
        stripped("file_config_name").alias("file_config_name"),
        stripped("output_table").alias("output_table"),
        stripped("transformation").alias("transformation"),
        stripped("dependent_transformation").alias("dependent_transformation"),
        "null_columns", "primary_columns",
        stripped("source_table").alias("source_table"),
        "output_columns", "output_file",
        trimmed_order(F.col("run_order")).alias("config_order"),
    ).distinct()


def clean_mappings(mappings: DataFrame) -> DataFrame:
    """Mappings with the transformation trimmed and ``mapping_order`` defaulted to 1."""
    return mappings.select(
        stripped("transformation").alias("transformation"),
        "command", "existing_format", "logic", "dependent_column", "output_column", "required_format",
        trimmed_order(F.col("run_order")).alias("mapping_order"),
    ).distinct()


def load_plan(configs: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row per config and matching mapping; configs without mappings appear once."""
    m = clean_mappings(mappings).withColumn("_has_mapping", F.lit(True))
    plan = clean_configs(configs).join(m, "transformation", "left")
    valid = F.when(F.col("_has_mapping").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("command").isin(*KNOWN_COMMANDS), F.lit(False))
    )
    return plan.select(
        "file_config_name", "output_table", "transformation", "config_order", "command", "mapping_order",
        "dependent_column", "output_column", valid.alias("valid"),
    )


def split_list(text: str | None) -> list[str]:
    """Items of a comma-separated config list, trimmed, empty items dropped."""
    if text is None:
        return []
    return [item.strip() for item in text.split(",") if item.strip()]


def reformat(col: Column, data_type: T.DataType, existing: str | None, required: str) -> Column:
    """A date or number rewritten from ``existing`` to ``required`` format; null when the input does not fit.

    Formats of numbers are described in ``feedcheck.functions.numbers``.
    """
    number = number_format(required)
    if number is not None:
        known = number_format(existing or PLAIN_NUMBER)
        if known is None:
            raise ValueError(f"{existing!r} is no format of numbers, but {required!r} is")
        return reformat_number(plain_text(col, data_type), known, number)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        parsed = col
    else:
        parsed = parse_with_date_format(col.cast("string"), existing or "yyyy-MM-dd")
    return F.date_format(parsed, required)


def mapping_column(df: DataFrame, mapping: dict) -> Column:
    command = mapping["command"]
    if command == "EXPR":
        return F.expr(mapping["logic"])
    if command == "REFORMAT":
        source = mapping["dependent_column"]
        return reformat(F.col(f"`{source}`"), df.schema[source].dataType,
                        mapping["existing_format"], mapping["required_format"])
    raise ValueError(f"unknown transformation command {command!r} for {mapping['output_column']!r}")


def derive_columns(df: DataFrame, mappings: list[dict]) -> DataFrame:
    """Apply mappings level by level in ascending ``mapping_order``.

    Mappings of one level are independent and become one projection; a level
    sees the columns made by lower levels.
    """
    for order in sorted({m["mapping_order"] for m in mappings}):
        level = [m for m in mappings if m["mapping_order"] == order]
        current = df
        df = df.withColumns({m["output_column"]: mapping_column(current, m) for m in level})
    return df


def add_null_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Add each listed column that is missing as a string column of nulls."""
    missing = {n: F.lit(None).cast("string") for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df


def dedupe_on(df: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per key value, chosen independently of partitioning and order."""
    if not keys:
        return df
    rest = [c for c in df.columns if c not in keys]
    return pick_one_per_key(df, keys, [], rest).select(*df.columns)


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in columns]) if columns else df


def apply_config(df: DataFrame, config: dict, mappings: list[dict]) -> DataFrame:
    """Derive, add null columns, dedupe on the primary columns, select the output layout."""
    bad = [m for m in mappings if m["command"] not in KNOWN_COMMANDS]
    if bad:
        raise ValueError(
            f"transformation {config['transformation']!r} has unknown commands: "
            + ", ".join(sorted({str(m['command']) for m in bad}))
        )
    df = derive_columns(df, mappings)
    df = add_null_columns(df, split_list(config["null_columns"]))
    keys, output = split_list(config["primary_columns"]), split_list(config["output_columns"])
    # Columns that nobody will see aren't shuffled to find the rows to keep.
    return project(dedupe_on(project(df, list(dict.fromkeys([*keys, *output])) if output else []), keys), output)


def run_order(configs: list[dict]) -> list[dict]:
    """Configs ordered so that each runs after the one it depends on, then by config order.

    Several outputs may share a transformation; one that depends on it gets the first of them.
    """
    by_transformation: dict[str, dict] = {}
    for config in sorted(configs, key=lambda c: (c["config_order"], c["output_table"])):
        by_transformation.setdefault(config["transformation"], config)
    done, ordered = set(), []

    def visit(config, trail=()):
        if id(config) in done:
            return
        name = config["transformation"]
        if id(config) in trail:
            raise ValueError(f"transformation dependency cycle through {name!r}")
        dep = config["dependent_transformation"]
        if dep:
            if dep not in by_transformation:
                raise ValueError(f"{name!r} depends on unknown transformation {dep!r}")
            visit(by_transformation[dep], (*trail, id(config)))
        done.add(id(config))
        ordered.append(config)

    for config in sorted(configs, key=lambda c: (c["config_order"], c["output_table"])):
        visit(config)
    return ordered
