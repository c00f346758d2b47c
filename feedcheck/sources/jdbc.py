"""Reading lookup tables from a relational database with Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """The result of ``query`` as a DataFrame, read in ``num_partitions`` parallel ranges.

    With a numeric ``partition_column`` and bounds, each task reads one range
    of it over its own connection; without, one task reads everything (fine
    for small lookup tables such as a currency map).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower and upper bounds")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_currency_map(spark: SparkSession, url: str, table: str = "currency_map",
                      properties: dict[str, str] | None = None) -> DataFrame:
    """The currency map (``key, preferred, value`` as strings) from a database table."""
    return read_jdbc(
        spark, url,
        f"SELECT CAST(key AS VARCHAR(255)) AS key, CAST(preferred AS VARCHAR(255)) AS preferred, "
        f"CAST(value AS VARCHAR(255)) AS value FROM {table}",
        properties,
    )
