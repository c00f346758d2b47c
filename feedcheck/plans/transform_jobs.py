"""Transformation runs: build a feed's output tables from its configs, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators import transform
from feedcheck.sources.sinks import VersionedTable


def feed_plan(configs: DataFrame, mappings: DataFrame, feed: str) -> tuple[list[dict], dict[str, list[dict]]]:
    """The feed's cleaned configs and the mappings of each transformation (metadata)."""
    cfgs = [r.asDict() for r in transform.clean_configs(configs).where(F.col("file_config_name") == feed).collect()]
    names = [c["transformation"] for c in cfgs]
    maps: dict[str, list[dict]] = {n: [] for n in names}
    if names:
        for r in transform.clean_mappings(mappings).where(F.col("transformation").isin(*names)).collect():
            maps[r["transformation"]].append(r.asDict())
    return cfgs, maps


def run_feed(
    spark: SparkSession,
    configs: DataFrame,
    mappings: DataFrame,
    feed: str,
    sources: dict[str, DataFrame],
    out_root: str,
) -> dict[str, DataFrame]:
    """Run every config of ``feed`` (dependencies first), write each output, return them by name.

    ``sources`` maps a ``source_table`` name to its DataFrame. An output table
    is written as a new version below ``out_root/tables/<name>``; an output
    file below ``out_root/<output_file>``. A config without a source reads the
    output of its dependent transformation.
    """
    cfgs, maps = feed_plan(configs, mappings, feed)
    outputs: dict[str, DataFrame] = {}
    by_transformation: dict[str, DataFrame] = {}
    for config in transform.run_order(cfgs):
        if config["source_table"]:
            if config["source_table"] not in sources:
                raise KeyError(f"no source named {config['source_table']!r}")
            source = sources[config["source_table"]]
        else:
            source = by_transformation[config["dependent_transformation"]]
        result = transform.apply_config(source, config, maps.get(config["transformation"], []))
        if config["output_file"]:
            target = f"{out_root}/{config['output_file'].strip().strip('/')}"
            result.write.mode("overwrite").parquet(target)
            written = spark.read.parquet(target)
        else:
            written = VersionedTable(spark, f"{out_root}/tables/{config['output_table']}").write(result)
        outputs[config["output_table"]] = written
        by_transformation.setdefault(config["transformation"], written)
    return outputs
