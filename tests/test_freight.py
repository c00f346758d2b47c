"""Freight in dollars at made-up rates."""

import datetime

from pyspark.sql import functions as F

from feedcheck.operators.shipments import daily_rates, freight_in_usd


def test_latest_rate_on_or_before_the_booking_day_counts(spark):
    at = lambda d, h=0: datetime.datetime(2024, 1, d, h)
    labels = spark.createDataFrame([("€", "EUR", None), ("US$", "USD", None)], "key string, preferred string, value string")
    lines = [("f1", 2, at(9), "2024-01-05", "EUR", "1.5"), ("f1", 3, at(9), "2024-01-05", "€", "2"),
             ("f0", 9, at(9), "2024-01-05", "EUR", "8"), ("f9", 2, at(8), "2024-01-05", "EUR", "9"),
             ("f1", 4, at(9), "2024-01-10", "EUR", "3"), ("f1", 5, at(9), "2024-01-11", "EUR", "0"),
             ("f1", 6, at(9), "2024-02-30", "EUR", "7"), ("f1", 7, at(9), "2024-01-06", None, "7"),
             ("f1", 8, at(9), "2024-01-01", "US$", "7"), ("f1", 9, at(9), "2024-01-01 00:00:00", "GBP", "7")]
    lines = spark.createDataFrame(lines, "path string, line_no int, modified_at timestamp_ntz, rate_date string, "
                                         "currency string, rate_to_usd string")
    shipments = [(1, at(5, 23), "EUR", 10.0), (1, at(5, 23), "EUR", 10.0), (2, at(9), "€", 1.0), (3, at(4), "EUR", 1.0),
                 (4, at(20), "EUR", 1.0), (5, None, "US$", 5.0), (6, None, "EUR", 5.0), (7, at(20), None, 5.0),
                 (8, at(20), "GBP", 5.0), (9, at(20), "EUR", None), (10, at(20), "EUR", float("nan"))]
    shipments = spark.createDataFrame(shipments, "shipment_id bigint, booked_at timestamp_ntz, currency string, freight_amount double")
    found = freight_in_usd(shipments.withColumn("extracted_at", F.col("booked_at")), daily_rates(lines, labels), labels)
    day = lambda d: datetime.date(2024, 1, d)
    assert sorted((r[0], r[2], r[3], repr(r[4])) for r in found.collect()) == [
        (1, "EUR", day(5), "20.0"), (1, "EUR", day(5), "20.0"), (2, "EUR", day(5), "2.0"), (3, "EUR", None, "None"),
        (4, "EUR", day(10), "3.0"), (5, "USD", None, "5.0"), (6, "EUR", None, "None"), (7, None, None, "None"),
        (8, "GBP", None, "None"), (9, "EUR", day(10), "None"), (10, "EUR", day(10), "nan")]
