"""Landing-zone jobs: validate files, quarantine bad rows, load accepted files.

State lives in tables below an output root:

* ``verdicts`` and ``findings``: one row per judged file / evaluated rule, and
  ``rejected``: paths whose code is not 0, for quarantine. A run judges only
  listed paths without a verdict and publishes the three tables in one step, so
  a stopped run leaves nothing half done and no path is judged twice.
* ``loaded_files``: the load ledger. Loads read only code-0 verdicts and skip
  ledger paths, so rejected files never load and reruns load nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.functions.joins import checked_broadcast
from feedcheck.functions.text import number_of_text, timestamp_of_text
from feedcheck.operators import landing, routing, rules, validation
from feedcheck.operators.landing import LandingZone
from feedcheck.sources.sinks import VersionedTable, materialize, path_exists
from feedcheck.sources.table_group import TableGroup


def _restricted(zone: LandingZone, files: DataFrame) -> LandingZone:
    return LandingZone(zone.spark, files, zone.lines, zone.typed_rows, zone.dictionary, zone.settings,
                       zone.source_column)


def _append(table: VersionedTable, rows: DataFrame) -> DataFrame:
    """Write current rows plus ``rows`` as the next version (small bookkeeping tables)."""
    if table.exists():
        rows = table.read().unionByName(rows)
    return table.write(rows)


def validate_zone(zone: LandingZone, out_root: str) -> dict[str, DataFrame]:
    """Judge every listed path that has no verdict yet; publish findings, verdicts and rejects together."""
    tables = TableGroup(zone.spark, f"{out_root}/judged")
    files, judged = zone.files, tables.read("verdicts")
    if judged is not None:
        files = files.join(judged.select("path"), "path", "left_anti")
    pending = _restricted(zone, files)
    stats = materialize(rules.rule_stats(pending))
    headers = materialize(validation.header_findings(pending))
    findings = validation.landing_findings(pending, stats, headers).select(
        "path", "column_name", "rule", "violations", "code")
    verdicts = materialize(validation.verdicts(pending, stats, headers))
    rejected = verdicts.where("code <> 0").select("path", "feed", "code", "message")
    tables.publish(tables.stage(findings, "findings"), tables.stage(verdicts, "verdicts"),
                   tables.stage(rejected, "rejected"))
    return {name: tables.read(name) for name in ("verdicts", "findings", "rejected")}


def csv_typed_rows(zone: LandingZone, feed_rules: list[dict], files: DataFrame) -> DataFrame:
    """Data lines of CSV files as the feed's typed columns (number -> double, date -> timestamp)."""
    names = [r["column_name"] for r in feed_rules]
    wide = landing.feed_rows(zone, names, files)
    converted = []
    for r in feed_rules:
        c = F.col(f"`{r['column_name']}`")
        if r["data_type"] == "number":
            c = number_of_text(c)
        elif r["data_type"] == "date":
            c = timestamp_of_text(c)
        converted.append(c.alias(r["column_name"]))
    return wide.select(F.col("path").alias("source_path"), "line_no", *converted)


def load_accepted(zone: LandingZone, verdicts: DataFrame, out_root: str) -> DataFrame:
    """Append the rows of code-0 files not yet loaded to one typed table per feed.

    Each load writes below ``tables/<feed>/load_id=<id>`` and then records its
    paths in the ledger; readers take only load ids present in the ledger, so
    an interrupted load is invisible and is redone on the next run.
    """
    spark = zone.spark
    ledger = VersionedTable(spark, f"{out_root}/loaded_files")
    accepted = verdicts.where("code = 0").join(zone.routes.select("path", "file_format"), "path")
    if ledger.exists():
        accepted = accepted.join(ledger.read().select("path"), "path", "left_anti")
    accepted = materialize(accepted.select("path", "feed", "file_format"))
    load_id = uuid.uuid4().hex
    entries = []
    for row in accepted.select("feed", "file_format").distinct().collect():
        feed, fmt = row["feed"], row["file_format"]
        files = accepted.where((F.col("feed") == feed) & (F.col("file_format") == fmt)).select("path")
        target = f"{out_root}/tables/{feed}/load_id={load_id}"
        if fmt == "csv":
            feed_rules = [r.asDict() for r in zone.rules.where(F.col("feed") == feed).orderBy("ordinal").collect()]
            rows = csv_typed_rows(zone, feed_rules, files)
            rows.write.mode("append").parquet(target)
            counts = spark.read.parquet(target).join(
                checked_broadcast(files.withColumnRenamed("path", "source_path")), "source_path", "left_semi"
            ).groupBy(F.col("source_path").alias("path")).agg(F.count("*").alias("rows_loaded"))
        else:
            src = zone.source_column
            rows = zone.typed_rows.join(checked_broadcast(files.withColumnRenamed("path", src)), src, "left_semi")
            rows.write.mode("append").parquet(target)
            counts = spark.read.parquet(target).groupBy(F.col(src).alias("path")).agg(
                F.count("*").alias("rows_loaded"))
        entries.append(
            files.join(counts, "path", "left").select(
                "path", F.lit(feed).alias("feed"), F.lit(fmt).alias("file_format"),
                F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                F.lit(load_id).alias("load_id"),
            )
        )
    if not entries:
        if ledger.exists():
            return ledger.read()
        empty = spark.createDataFrame(
            [], "path string, feed string, file_format string, rows_loaded bigint, load_id string")
        return ledger.write(empty)
    new = entries[0]
    for e in entries[1:]:
        new = new.unionByName(e)
    return _append(ledger, new)


def loaded_table(spark, out_root: str, feed: str) -> DataFrame | None:
    """The committed rows of a feed's typed table (loads recorded in the ledger only)."""
    ledger = VersionedTable(spark, f"{out_root}/loaded_files")
    root = f"{out_root}/tables/{feed}"
    if not ledger.exists() or not path_exists(spark, root):
        return None
    ids = ledger.read().where(F.col("feed") == feed).select("load_id").distinct()
    return spark.read.parquet(root).join(checked_broadcast(ids), "load_id", "left_semi")


def quarantine_flags(zone: LandingZone, files: DataFrame) -> DataFrame:
    """``(path, line_no, codes)`` of CSV data lines breaking at least one row rule."""
    pairs = rules._format_checks(zone.rules)
    cells = rules.with_cell_values(rules.csv_rule_cells(zone, files))
    value = F.col("value")
    flags = rules.csv_violation_flags(value, pairs)
    rule_on = {
        "v_type": (routing.CODE_WRONG_TYPE, F.lit(True)),
        "v_allowed": (routing.CODE_NOT_ALLOWED, F.lit(True)),
        "v_min": (routing.CODE_BELOW_MIN, F.lit(True)),
        "v_max": (routing.CODE_ABOVE_MAX, F.lit(True)),
        "v_length": (routing.CODE_TOO_LONG, F.lit(True)),
        "v_denied": (routing.CODE_DENIED, F.lit(True)),
        "v_null": (routing.CODE_NULL, ~F.col("nullable")),
        "v_format": (routing.CODE_BAD_FORMAT, F.lit(True)),
    }
    codes = F.array_compact(F.array(*[
        F.when(flags[name] & on, F.lit(code)) for name, (code, on) in rule_on.items()
    ]))
    bad_cells = cells.select("path", "line_no", codes.alias("codes")).where(F.size("codes") > 0)
    return bad_cells.groupBy("path", "line_no").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("codes")
    )


def quarantine(zone: LandingZone, out_root: str) -> DataFrame:
    """Split data lines of eligible CSV files into quarantined (with codes) and clean tables."""
    spark = zone.spark
    eligible = validation.eligible_files(zone).where("file_format = 'csv'").select("path")
    eligible = materialize(eligible)
    lines = zone.data_lines(eligible).select("path", "line_no", "line")
    bad = lines.join(quarantine_flags(zone, eligible), ["path", "line_no"])
    written = VersionedTable(spark, f"{out_root}/quarantined").write(bad)
    clean = lines.join(
        written.select("path", "line_no"), ["path", "line_no"], "left_anti")
    VersionedTable(spark, f"{out_root}/clean_lines").write(clean)
    return written
