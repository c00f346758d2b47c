"""Access to the landing-zone tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "landing_files",
    "landing_lines",
    "shipments",
    "data_dictionary",
    "app_settings",
    "transform_configs",
    "transform_mappings",
    "currency_map",
    "carrier_snapshots",
    "carrier_history",
)


class Tables:
    """Lazily opened tables below ``base``; reads are plain Parquet scans.

    Nothing is read until a DataFrame is used, and Catalyst prunes columns and
    pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @cached_property
    def data_dictionary(self) -> DataFrame:
        return self.table("data_dictionary")

    @cached_property
    def app_settings(self) -> DataFrame:
        return self.table("app_settings")

    @cached_property
    def transform_configs(self) -> DataFrame:
        return self.table("transform_configs")

    @cached_property
    def transform_mappings(self) -> DataFrame:
        return self.table("transform_mappings")

    @cached_property
    def currency_map(self) -> DataFrame:
        return self.table("currency_map")

    @cached_property
    def carrier_snapshots(self) -> DataFrame:
        return self.table("carrier_snapshots")

    @cached_property
    def carrier_history(self) -> DataFrame:
        return self.table("carrier_history")
