"""Shipment-table operators: latest versions, lateness, volumes, profiles and estimates.

Reductions per key use aggregate functions with partial aggregation
(``max`` over a struct, ``count``, sketches) instead of windows, so a key that
holds a large share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.functions.joins import checked_broadcast, require_unique
from feedcheck.functions.text import iso_day_of_text, number_of_text


def _orderable(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.MapType):
        return False
    if isinstance(data_type, T.ArrayType):
        return _orderable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    return True


def pick_one_per_key(df: DataFrame, keys: list[str], first: list[Column] | None = None,
                     columns: list[str] | None = None, lowest: bool = False) -> DataFrame:
    """One whole row per key, chosen deterministically.

    The row with the greatest (or, with ``lowest``, the smallest) ``first``
    values wins; ties are broken by the remaining columns, so the choice does
    not depend on partitioning or input order. ``max``/``min`` over a struct
    are partially aggregated, so a hot key is reduced map-side.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    first = first or []
    order = [f"_o{i}" for i in range(len(first))]
    staged = df.select(*keys, *[c.alias(n) for c, n in zip(first, order)], *columns)
    schema = dict((f.name, f.dataType) for f in staged.schema.fields)
    ordered = [c for c in columns if _orderable(schema[c])]
    carried = [c for c in columns if not _orderable(schema[c])]
    key_struct = F.struct(*order, *ordered)
    agg = F.min if lowest else F.max
    if carried:
        picked = (F.min_by if lowest else F.max_by)(F.struct(*carried), key_struct)
        reduced = staged.groupBy(*keys).agg(agg(key_struct).alias("_k"), picked.alias("_c"))
        return reduced.select(*keys, *[F.col(f"_k.{c}").alias(c) for c in ordered],
                              *[F.col(f"_c.{c}").alias(c) for c in carried]).select(*keys, *columns)
    reduced = staged.groupBy(*keys).agg(agg(key_struct).alias("_k"))
    return reduced.select(*keys, *[F.col(f"_k.{c}").alias(c) for c in columns])


def latest_versions(shipments: DataFrame, key: str = "shipment_id", version: str = "extracted_at",
                    columns: list[str] | None = None) -> DataFrame:
    """The most recently extracted row of every key."""
    columns = columns or [c for c in shipments.columns if c != key]
    return pick_one_per_key(shipments, [key], [F.col(version)], columns)


def first_versions(shipments: DataFrame, key: str = "shipment_id", version: str = "extracted_at",
                   columns: list[str] | None = None) -> DataFrame:
    """The earliest extracted row of every key."""
    columns = columns or [c for c in shipments.columns if c != key]
    return pick_one_per_key(shipments, [key], [F.col(version)], columns, lowest=True)


def late_rows(shipments: DataFrame, max_lag_hours: float = 72.0) -> DataFrame:
    """Rows extracted more than ``max_lag_hours`` after booking."""
    lag = (F.col("extracted_at") - F.col("booked_at")).cast("interval second").cast("decimal(20,6)").cast("double") / 3600
    return (
        shipments.where(F.col("booked_at").isNotNull())
        .select("shipment_id", "booked_at", "extracted_at", lag.alias("lag_hours"))
        .where(F.col("lag_hours") > max_lag_hours)
    )


def status_transitions(shipments: DataFrame, key: str = "shipment_id", version: str = "extracted_at",
                       status: str = "status") -> DataFrame:
    """Changes of status between consecutive extracts of a key, and how many keys have each.

    An extract is all rows of a key with one ``version``. Each of its statuses, null included, pairs
    with each different one of the next extract.
    """
    extracts = shipments.groupBy(key, version).agg(F.collect_set(F.struct(F.col(status).alias("status"))).alias("new"))
    order = Window.partitionBy(key).orderBy(version)
    return (
        extracts.withColumn("old", F.lag("new").over(order))
        .select(key, F.explode("old").alias("old"), "new")
        .select(key, F.col("old.status").alias("from_status"), F.explode("new.status").alias("to_status"))
        .where(~F.col("from_status").eqNullSafe(F.col("to_status")))
        .groupBy(key, "from_status", "to_status").agg(F.count("*").alias("n"))
        .groupBy("from_status", "to_status").agg(F.sum("n").alias("transitions"), F.count("*").alias("shipments"))
    )


def volume_by_carrier_day(shipments: DataFrame) -> DataFrame:
    """Rows, distinct shipments and weight per carrier and booking day.

    Distinct shipments use a two-level aggregation (per carrier, day and id,
    then per carrier and day): the dominant carrier's rows are spread by id
    in the first level instead of landing in one task.
    """
    weight = F.when(~F.isnan("weight_kg"), F.col("weight_kg"))
    per_id = shipments.groupBy("carrier_code", F.to_date("booked_at").alias("booked_date"), "shipment_id").agg(
        F.count("*").alias("n"), F.sum(weight).alias("w"), F.count(weight).alias("wn")
    )
    return per_id.groupBy("carrier_code", "booked_date").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count("shipment_id").cast("bigint").alias("shipments"),
        F.when(F.sum("wn") > 0, F.sum("w")).alias("weight_kg"),
    )


def unknown_codes(shipments: DataFrame, known: DataFrame, code: str = "carrier_code") -> DataFrame:
    """Codes used by shipments that ``known`` does not contain, with row and shipment counts."""
    per_id = (
        shipments.where(F.col(code).isNotNull())
        .groupBy(code, "shipment_id").agg(F.count("*").alias("n"))
        .join(known.select(code).distinct(), code, "left_anti")
    )
    return per_id.groupBy(code).agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count("shipment_id").cast("bigint").alias("shipments")
    )


def _stack(columns: list[str], per_column) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), *per_column(c)) for c in columns]))


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column (NaN left out)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    idx = {c: i for i, c in enumerate(columns)}
    return wide.select(_stack(columns, lambda c: [
        F.col(f"c{idx[c]}").cast("bigint").alias("count"), F.col(f"m{idx[c]}").alias("mean"),
        F.col(f"s{idx[c]}").alias("stddev"), F.col(f"lo{idx[c]}").alias("min"), F.col(f"hi{idx[c]}").alias("max"),
    ]))


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column, in one pass.

    Cells are unpivoted to ``(column_name, value)`` and one sketch is kept per
    column, so each task holds one small register array per column. With
    ``rsd=0.01`` the standard error is 1%, well inside a 5% tolerance; small
    cardinalities are counted almost exactly. Values are compared by their
    text; for floating columns NaN is one value and -0.0 equals 0.0.
    """
    schema = dict(df.dtypes)
    cells = []
    for c in columns:
        v = F.col(f"`{c}`")
        if schema[c] in ("double", "float"):
            v = F.when(F.isnan(v), F.lit("NaN")).when(v == 0, F.lit("0")).otherwise(v.cast("string"))
        else:
            v = v.cast("string")
        cells.append(F.struct(F.lit(c).alias("column_name"), v.alias("value")))
    unpivoted = df.select(F.inline(F.array(*cells)))
    return unpivoted.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_estimate")
    )


def quantiles_by_group(df: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable summary per group, so each task
    sends one small summary per group to the shuffle, however skewed the groups.
    """
    v = F.col(value)
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    per_group = clean.groupBy(group).agg(
        F.percentile_approx(value, list(quantiles), accuracy).alias("qs")
    )
    return per_group.select(
        group,
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("qs").alias(value))),
    )


def frequent_values(df: DataFrame, columns: list[str], min_share: float = 0.01) -> DataFrame:
    """Values above ``min_share`` of a column's non-null rows, with their counts.

    Counts come from one aggregation keyed by (column, value) over all columns
    at once; a frequent value is combined map-side, so heavy hitters cost the
    shuffle nothing extra. The counts are exact, inside any approximate bound.
    """
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns
    ]))).where(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count("*").alias("approx_rows"))
    totals = counts.groupBy("column_name").agg(F.sum("approx_rows").alias("n"))
    # one row per requested column: bounded by the argument, not by the data
    return (
        counts.join(F.broadcast(totals), "column_name")
        .where(F.col("approx_rows") > F.col("n") * F.lit(min_share))
        .select("column_name", "value", F.col("approx_rows").cast("bigint"))
    )


def normalize_labels(facts: DataFrame, label_map: DataFrame, label: str = "currency") -> DataFrame:
    """Replace a label by the map's preferred code (exact key match), keeping unmatched labels.

    The map must not repeat a key, or the join would multiply rows; it is
    rejected before anything runs. It is broadcast after a size check.
    """
    require_unique(label_map, ["key"], "currency map")
    lookup = checked_broadcast(label_map.select(F.col("key").alias("_key"), "preferred", F.col("value").alias("_name")))
    joined = facts.join(lookup, F.col(label) == F.col("_key"), "left")
    return joined.select(
        *facts.columns,
        F.when(F.col(label).isNotNull(), F.coalesce(F.col("preferred"), F.col(label))).alias("currency_code"),
        F.col("_name").alias("currency_name"),
    )


def latest_by_day(facts: DataFrame, versions: DataFrame, key: str, day: str, since: str, columns: list[str]) -> DataFrame:
    """``facts`` with the ``columns`` of their key's latest version ``since`` their day or before; null without one.

    ``versions`` has one row for each key and day. Only the different keys and days of the facts are sorted in
    with them, however many facts share one, and the result is joined back by equal values.
    """
    asked = facts.select(key, F.col(day).alias("_day")).where(F.col(key).isNotNull() & F.col("_day").isNotNull()).distinct()
    known = versions.select(key, F.col(since).alias("_day"), F.struct(since, *columns).alias("_found"))
    order = Window.partitionBy(key).orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = asked.unionByName(known, allowMissingColumns=True).withColumn("_asked", F.col("_found").isNull())
    latest = latest.withColumn("_found", F.last("_found", ignorenulls=True).over(order)).where("_asked AND _found IS NOT NULL")
    names = [c for c in facts.columns]
    return facts.join(latest.withColumnRenamed("_day", day).drop("_asked"), [key, day], "left").select(
        *names, "_found.*")


def daily_rates(lines: DataFrame, label_map: DataFrame) -> DataFrame:
    """``currency_code, rate_date, rate`` from texts ``rate_date, currency, rate_to_usd`` of delivered files.

    Of several rates for one currency and day the last delivered counts: by ``modified_at``, then ``path``
    and ``line_no``. Lines without a currency, a real day or a rate above zero are left out.
    """
    parsed = normalize_labels(lines, label_map).withColumns(
        {"rate_date": iso_day_of_text(F.col("rate_date")), "rate": number_of_text(F.col("rate_to_usd"))})
    usable = parsed.where("currency_code IS NOT NULL AND rate_date IS NOT NULL AND rate > 0")
    order = [F.col(c) for c in ("modified_at", "path", "line_no")]
    return pick_one_per_key(usable, ["currency_code", "rate_date"], order, ["rate"])


def freight_in_usd(shipments: DataFrame, rates: DataFrame, label_map: DataFrame) -> DataFrame:
    """Every shipment row's freight amount in US dollars, at the latest rate on or before its booking day.

    Dollars need no rate. The result is null without an amount or a rate.
    """
    facts = shipments.select("shipment_id", "extracted_at", "currency", "freight_amount", F.to_date("booked_at").alias("day"))
    priced = latest_by_day(normalize_labels(facts, label_map), rates.where("currency_code <> 'USD'"),
                           "currency_code", "day", "rate_date", ["rate"])
    rate = F.when(F.col("currency_code") == "USD", 1.0).otherwise(F.col("rate"))
    return priced.select("shipment_id", "extracted_at", "currency_code", "rate_date",
                         (F.col("freight_amount") * rate).alias("freight_usd"))


def unmapped_labels(labels: DataFrame, label_map: DataFrame) -> DataFrame:
    """``(source, label, row_count)`` of labels that match no map key."""
    keys = checked_broadcast(label_map.select(F.col("key").alias("label")).distinct())
    return (
        labels.where(F.col("label").isNotNull())
        .join(keys, "label", "left_anti")
        .groupBy("source", "label")
        .agg(F.count("*").cast("bigint").alias("row_count"))
    )
