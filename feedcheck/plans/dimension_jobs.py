"""A dimension kept from delivered files: each is judged, transformed and merged into a type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.operators import landing, transform
from feedcheck.plans.history_jobs import empty_history, merge_into
from feedcheck.plans.landing_jobs import validate_zone
from feedcheck.plans.transform_jobs import feed_plan
from feedcheck.sources.table_group import TableGroup


def load_dimension(zone: landing.LandingZone, feed: str, output_table: str, configs: DataFrame, mappings: DataFrame,
                   out_root: str) -> dict[str, DataFrame]:
    """Bring the feed's CSV files that weren't merged yet into the history of ``output_table``.

    Files are full snapshots, merged in the order of the dates in their names; those without a date are left
    out. A file with any failing check is only listed as ``rejected``, and neither closes nor opens a version.
    Mappings with an unknown command are listed as ``skipped_mappings`` and otherwise ignored. The history and
    the names of merged files are published together.
    """
    judged = validate_zone(zone, out_root)
    config_rows, by_name = feed_plan(configs, mappings, feed)
    config = next(c for c in config_rows if c["output_table"] == output_table)
    planned = by_name[config["transformation"]]
    valid = [m for m in planned if m["command"] in transform.KNOWN_COMMANDS]
    skipped = [(m["transformation"], m["output_column"], m["command"]) for m in planned if m not in valid]
    skipped = zone.spark.createDataFrame(skipped, "transformation string, output_column string, command string")
    columns = [r[0] for r in zone.rules.where(F.col("feed") == feed).orderBy("ordinal").select("column_name").collect()]

    def transformed(files: DataFrame) -> DataFrame:
        rows = landing.feed_rows(zone, columns, files).drop("path", "line_no", "header")
        return transform.apply_config(rows, config, valid)

    table = TableGroup(zone.spark, f"{out_root}/{output_table}")
    accepted = judged["verdicts"].where((F.col("code") == 0) & (F.col("feed") == feed)).select(
        "path", landing.business_date("path").alias("day")).where("day IS NOT NULL")
    merged = table.read("merged_files")
    if merged is not None:
        accepted = accepted.join(merged, "path", "left_anti")
    for day in [r[0] for r in accepted.select("day").distinct().orderBy("day").collect()]:
        files = accepted.where(F.col("day") == day).select("path")
        merge_into(table, transformed(files), day, also=table.stage(files, "merged_files"))
    history = table.read("history")
    if history is None:
        history = empty_history(transformed(accepted.select("path").limit(0)))
    return {"history": history, "rejected": judged["rejected"], "skipped_mappings": skipped}
