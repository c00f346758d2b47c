"""The shipment feed's configured transformations over the sf0.001 tables."""

import os

from pyspark.sql import functions as F

from feedcheck import queries


def test_shipment_clean_has_one_consistent_row_per_shipment(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = queries.run_feed_transformations(spark, folder)
    assert out.columns == ["shipment_id", "carrier_code", "mode_std", "weight_g", "heavy", "booked_day", "invoice_no"]
    shipments = spark.read.parquet(f"{folder}/shipments.parquet")
    assert out.count() == shipments.select("shipment_id").distinct().count()
    assert out.select("shipment_id").distinct().count() == out.count()
    # every output row is computed from one input row of its shipment
    derived = shipments.select(
        "shipment_id", "carrier_code", F.upper(F.trim("mode")).alias("mode_std"),
        (F.col("weight_kg") * 1000).alias("weight_g"),
        F.date_format("booked_at", "yyyy-MM-dd").alias("booked_day"),
    )
    keys = ["shipment_id", "carrier_code", "mode_std", "weight_g", "booked_day"]
    joined = out.alias("a").join(
        derived.alias("b"),
        [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys],
        "left_anti",
    )
    assert joined.count() == 0
    heavy = out.where(F.col("heavy") != (F.col("weight_g") > 5_000_000))
    assert heavy.count() == 0
    assert out.where(F.col("invoice_no").isNotNull()).count() == 0
