"""Named reports over a folder of landing-zone tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (one Parquet table per name, see ``feedcheck.sources.tables``)
and returns a DataFrame. Jobs that must write (findings, verdicts, history
versions, loaded tables) write below the session's ``spark.checkpoint.dir``
in a fresh folder per call and return what they wrote.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators import landing, routing, rules, validation
from feedcheck.operators.landing import LandingZone
from feedcheck.sources.sinks import materialize
from feedcheck.sources.tables import Tables

SHIPMENT_FEED = "GLOBAL_TMS_SHIPMENTS_DAILY"


def landing_zone(spark: SparkSession, tables_dir: str) -> LandingZone:
    t = Tables(spark, tables_dir)
    return LandingZone(spark, t.landing_files, t.landing_lines, t.shipments, t.data_dictionary, t.app_settings)


# -- routing and dictionary -------------------------------------------------------------

def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed, file name and format of every listed object; 1001 when unroutable."""
    return routing.route_files(Tables(spark, tables_dir).landing_files)


def check_file_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routable files whose extension differs from the feed's expected format (1009)."""
    t = Tables(spark, tables_dir)
    return routing.check_file_format(routing.route_files(t.landing_files), t.app_settings)


def check_dictionary_defined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routable files whose feed has no dictionary rows (1005)."""
    t = Tables(spark, tables_dir)
    return routing.check_dictionary_defined(routing.route_files(t.landing_files), t.data_dictionary)


def resolve_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column rules of every checkable file, switched-off rules null, defaults filled."""
    zone = landing_zone(spark, tables_dir)
    return zone.resolved()


def dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: routable files, dictionary columns and expected format."""
    t = Tables(spark, tables_dir)
    return routing.dictionary_coverage(routing.route_files(t.landing_files), t.data_dictionary, t.app_settings)


def lint_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed or contradictory dictionary rules."""
    return routing.lint_dictionary(Tables(spark, tables_dir).data_dictionary)


# -- landing structure -----------------------------------------------------------------

def parse_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data line and header position of every routable CSV file."""
    return landing_zone(spark, tables_dir).parsed_rows()


def check_empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkable files with no data rows (1006)."""
    return landing.check_empty_files(landing_zone(spark, tables_dir))


def check_blank_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank CSV header cells (1004)."""
    return landing.check_blank_columns(landing_zone(spark, tables_dir))


def check_duplicate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names repeated in a file, ignoring case (1008)."""
    return landing.check_duplicate_columns(landing_zone(spark, tables_dir))


def check_extra_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File columns absent from the feed's dictionary (1002)."""
    return landing.check_extra_columns(landing_zone(spark, tables_dir))


def check_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary columns the file lacks (1003)."""
    return landing.check_missing_columns(landing_zone(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CSV header layouts per feed with their file counts."""
    return landing.header_layouts(landing_zone(spark, tables_dir))


def ragged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV data lines whose field count differs from the header's."""
    return landing.ragged_rows(landing_zone(spark, tables_dir))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, empty lines and distinct lines per text file, with its listed size."""
    t = Tables(spark, tables_dir)
    return landing.file_row_counts(t.landing_lines, t.landing_files)


def feed_arrivals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes arrived per feed and day."""
    return landing.feed_arrivals_daily(Tables(spark, tables_dir).landing_files)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files modified more than a week after the business date in their name."""
    return landing.late_files(Tables(spark, tables_dir).landing_files, 7)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty contents delivered under several names."""
    return landing.duplicate_deliveries(Tables(spark, tables_dir).landing_files)


def profile_landing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled, null and distinct counts and value lengths per feed and CSV column."""
    return landing.profile_landing_columns(landing_zone(spark, tables_dir))


# -- rule checks ------------------------------------------------------------------------

def _check(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    return rules.check_rule(landing_zone(spark, tables_dir), rule)


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the allowed list, per checkable file and column (1010)."""
    return _check(spark, tables_dir, "allowed")


def check_min_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values below the minimum, per checkable file and column (1012)."""
    return _check(spark, tables_dir, "min")


def check_max_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values above the maximum, per checkable file and column (1013)."""
    return _check(spark, tables_dir, "max")


def check_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values longer than the limit, per checkable file and column (1014)."""
    return _check(spark, tables_dir, "length")


def check_denied_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values on the denied list, per checkable file and column (1011)."""
    return _check(spark, tables_dir, "denied")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in columns declared not nullable, per checkable file (1015)."""
    return _check(spark, tables_dir, "not_null")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies in columns declared unique, per checkable file (1016)."""
    return _check(spark, tables_dir, "unique")


def check_data_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null values not matching the declared format, per checkable file (1017)."""
    return _check(spark, tables_dir, "format")


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose values do not fit the declared type family (1007)."""
    return rules.check_column_types(rules.rule_stats(landing_zone(spark, tables_dir)))


def validate_landing_zone_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every listed file, computed without writing anything."""
    return validation.verdicts(landing_zone(spark, tables_dir))


# -- carrier history ------------------------------------------------------------------

FIRST_SNAPSHOT_DAY = datetime.date(2024, 1, 31)
AS_OF_DAY = datetime.date(2024, 3, 15)


def _history_inputs(spark: SparkSession, tables_dir: str, day: datetime.date):
    from feedcheck.plans.history_jobs import seed_history

    t = Tables(spark, tables_dir)
    snapshot = t.carrier_snapshots.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
    return seed_history(t.carrier_history, t.carrier_snapshots), snapshot


def record_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The January carrier snapshot with a content hash over its business columns."""
    from feedcheck.operators.history import with_record_hash

    snap = Tables(spark, tables_dir).carrier_snapshots.where(F.col("snapshot_date") == F.lit(FIRST_SNAPSHOT_DAY))
    return with_record_hash(snap)


def scd2_closed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows the January snapshot no longer contains, open ones closed."""
    from feedcheck.operators.history import closed_rows

    return closed_rows(*_history_inputs(spark, tables_dir, FIRST_SNAPSHOT_DAY), FIRST_SNAPSHOT_DAY)


def scd2_inserted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """January snapshot rows that no open version matches, as new open versions."""
    from feedcheck.operators.history import inserted_rows

    return inserted_rows(*_history_inputs(spark, tables_dir, FIRST_SNAPSHOT_DAY), FIRST_SNAPSHOT_DAY)


def scd2_unchanged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose content still occurs in the January snapshot."""
    from feedcheck.operators.history import unchanged_rows

    return unchanged_rows(*_history_inputs(spark, tables_dir, FIRST_SNAPSHOT_DAY), FIRST_SNAPSHOT_DAY)


def merge_carrier_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier history after merging the January snapshot, written as a new version."""
    from feedcheck.plans.history_jobs import merge_into, start_history
    from feedcheck.session import new_work_dir

    history, snapshot = _history_inputs(spark, tables_dir, FIRST_SNAPSHOT_DAY)
    table = start_history(spark, history, new_work_dir(spark, "carrier_history"))
    merge_into(table, snapshot, FIRST_SNAPSHOT_DAY)
    return table.read("history")


def replay_carrier_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier history rebuilt by merging all monthly snapshots in date order."""
    from feedcheck.plans.history_jobs import replay_snapshots
    from feedcheck.session import new_work_dir

    t = Tables(spark, tables_dir)
    return replay_snapshots(spark, t.carrier_history, t.carrier_snapshots, new_work_dir(spark, "carrier_history"))


def replay_tracked_carrier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier history rebuilt so that a new contact address alone opens no new version."""
    from feedcheck.plans.history_jobs import replay_snapshots
    from feedcheck.session import new_work_dir

    t = Tables(spark, tables_dir)
    return replay_snapshots(spark, t.carrier_history, t.carrier_snapshots,
                            new_work_dir(spark, "tracked_carrier_history"), untracked=("contact_email",))


def carrier_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier versions valid on 2024-03-15 in the rebuilt history."""
    from feedcheck.operators.history import as_of, business_columns

    rebuilt = replay_carrier_snapshots(spark, tables_dir)
    return as_of(rebuilt, AS_OF_DAY).select(*business_columns(rebuilt), "effective_from")


def history_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers whose stored history has several open versions, overlaps or inverted rows."""
    from feedcheck.operators.history import history_integrity as integrity

    return integrity(Tables(spark, tables_dir).carrier_history)


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and carriers added and removed between consecutive monthly snapshots."""
    from feedcheck.operators.history import snapshot_changes as changes

    return changes(Tables(spark, tables_dir).carrier_snapshots)


# -- shipments --------------------------------------------------------------------------

LATEST_COLUMNS = ["extracted_at", "booked_at", "shipped_at", "carrier_code", "mode", "weight_kg", "status", "currency"]
PROFILED_COLUMNS = ["shipment_id", "weight_kg", "volume_m3", "pieces", "freight_amount"]
TOP_VALUE_COLUMNS = ["carrier_code", "mode", "status", "currency", "origin_port", "dest_port"]


def shipment_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently extracted version of every shipment."""
    from feedcheck.operators.shipments import latest_versions

    return latest_versions(Tables(spark, tables_dir).shipments, columns=LATEST_COLUMNS)


def shipment_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often shipments go from one status to another between consecutive extracts."""
    from feedcheck.operators.shipments import status_transitions

    return status_transitions(Tables(spark, tables_dir).shipments)


def late_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment rows extracted more than 72 hours after booking."""
    from feedcheck.operators.shipments import late_rows

    return late_rows(Tables(spark, tables_dir).shipments, 72.0)


def carrier_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct shipments and weight per carrier and booking day."""
    from feedcheck.operators.shipments import volume_by_carrier_day

    return volume_by_carrier_day(Tables(spark, tables_dir).shipments)


def unknown_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes in shipments that neither snapshots nor stored history know."""
    from feedcheck.operators.shipments import unknown_codes

    t = Tables(spark, tables_dir)
    known = t.carrier_snapshots.select("carrier_code").unionByName(t.carrier_history.select("carrier_code"))
    return unknown_codes(t.shipments, known)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of each numeric shipment column."""
    from feedcheck.operators.shipments import numeric_profile

    return numeric_profile(Tables(spark, tables_dir).shipments, PROFILED_COLUMNS)


def approx_distinct_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every scalar shipment column."""
    from feedcheck.operators.shipments import approx_distinct

    shipments = Tables(spark, tables_dir).shipments
    scalar = [f.name for f in shipments.schema.fields if f.name != "handling_codes"
              and not f.dataType.typeName() in ("array", "map", "struct")]
    return approx_distinct(shipments, scalar)


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weight per transport mode."""
    from feedcheck.operators.shipments import quantiles_by_group

    return quantiles_by_group(Tables(spark, tables_dir).shipments, "mode", "weight_kg")


def approx_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent values (above 1% of rows) of the main text columns of shipments."""
    from feedcheck.operators.shipments import frequent_values

    return frequent_values(Tables(spark, tables_dir).shipments, TOP_VALUE_COLUMNS, 0.01)


def normalize_shipment_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments with their currency label replaced by the map's preferred code."""
    from feedcheck.operators.shipments import normalize_labels

    t = Tables(spark, tables_dir)
    facts = t.shipments.select("shipment_id", "extracted_at", "currency")
    return normalize_labels(facts, t.currency_map, "currency")


def unmapped_currency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency labels in shipments and landed CSV files that the map does not know."""
    from feedcheck.operators.shipments import unmapped_labels

    t = Tables(spark, tables_dir)
    zone = landing_zone(spark, tables_dir)
    from_shipments = t.shipments.select(F.lit("shipments").alias("source"), F.col("currency").alias("label"))
    from_files = (
        zone.parsed_rows().where(F.col("column_name") == "currency")
        .select(F.lit("landing").alias("source"), F.col("value").alias("label"))
    )
    return unmapped_labels(from_shipments.unionByName(from_files), t.currency_map)


def shipments_carrier_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment with the carrier version valid on its booking day."""
    from feedcheck.operators.history import valid_versions_for

    history = replay_carrier_snapshots(spark, tables_dir)
    facts = Tables(spark, tables_dir).shipments.select("shipment_id", "extracted_at", "carrier_code", "booked_at")
    out = valid_versions_for(facts, history, "carrier_code", F.to_date("booked_at"),
                             ["carrier_name", "country", "payment_terms"])
    return out.drop("booked_at")


def validate_shipment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the whole shipment table breaking each rule of the shipment feed."""
    from feedcheck.plans.validation_jobs import validate_table

    t = Tables(spark, tables_dir)
    return validate_table(t.shipments.drop("source_file"), t.data_dictionary, SHIPMENT_FEED, gate=False)


# -- transformations --------------------------------------------------------------------

ORDER_FEED = "EMEA_TMS_FREIGHT_ORDERS"
CARRIER_FEED = "AMER_ERP_CARRIER_MASTER"


def _config(t: Tables, output_table: str) -> dict:
    from feedcheck.operators.transform import clean_configs

    rows = clean_configs(t.transform_configs).where(F.col("output_table") == output_table).collect()
    if not rows:
        raise KeyError(f"no transformation config for output table {output_table!r}")
    return rows[0].asDict()


def _mappings(t: Tables, transformation: str) -> list[dict]:
    from feedcheck.operators.transform import clean_mappings

    return [r.asDict() for r in
            clean_mappings(t.transform_mappings).where(F.col("transformation") == transformation).collect()]


def load_transform_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformation configs joined to their column mappings, cleaned."""
    from feedcheck.operators.transform import load_plan

    t = Tables(spark, tables_dir)
    return load_plan(t.transform_configs, t.transform_mappings)


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expression columns of transformation ship_clean on every shipment row."""
    from feedcheck.operators.transform import derive_columns as derive

    t = Tables(spark, tables_dir)
    exprs = [m for m in _mappings(t, "ship_clean") if m["command"] == "EXPR"]
    out = derive(t.shipments, exprs)
    return out.select("shipment_id", "extracted_at", *[m["output_column"] for m in sorted(
        exprs, key=lambda m: (m["mapping_order"], m["output_column"]))])


def reformat_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship dates of the EMEA order feed rewritten as dd/MM/yyyy (null when they do not fit)."""
    from feedcheck.operators.landing import feed_rows
    from feedcheck.operators.transform import derive_columns as derive

    t = Tables(spark, tables_dir)
    mapping = [m for m in _mappings(t, "order_clean") if m["command"] == "REFORMAT"]
    zone = landing_zone(spark, tables_dir)
    files = zone.csv_files.where(F.col("feed") == ORDER_FEED)
    source_col = mapping[0]["dependent_column"]
    rows = feed_rows(zone, [source_col], files).where(F.array_contains("header", source_col))
    out = derive(rows.drop("header"), [dict(m, mapping_order=1) for m in mapping])
    return out.select("path", "line_no", source_col, *[m["output_column"] for m in mapping])


def add_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment rows with the configured null columns added."""
    from feedcheck.operators.transform import add_null_columns as add, split_list

    t = Tables(spark, tables_dir)
    names = split_list(_config(t, "shipment_clean")["null_columns"])
    return add(t.shipments, names).select("shipment_id", "extracted_at", *names)


def dedupe_primary_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One shipment row per configured primary key value."""
    from feedcheck.operators.transform import dedupe_on, split_list

    t = Tables(spark, tables_dir)
    keys = split_list(_config(t, "shipment_clean")["primary_columns"])
    return dedupe_on(t.shipments.select(*keys, "extracted_at", "status", "carrier_code"), keys)


def project_output_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured output columns of the carrier master feed's data lines, in order."""
    from feedcheck.operators.landing import feed_rows
    from feedcheck.operators.transform import split_list

    t = Tables(spark, tables_dir)
    columns = split_list(_config(t, "carrier_dim")["output_columns"])
    zone = landing_zone(spark, tables_dir)
    files = zone.csv_files.where(F.col("feed") == CARRIER_FEED)
    rows = feed_rows(zone, columns, files)
    holds_all = F.lit(True)
    for c in columns:
        holds_all = holds_all & F.array_contains("header", c)
    return rows.where(holds_all).select("path", "line_no", *columns)


def run_feed_transformations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the shipment feed's output tables in order and return shipment_clean."""
    from feedcheck.plans.transform_jobs import run_feed
    from feedcheck.session import new_work_dir

    t = Tables(spark, tables_dir)
    outputs = run_feed(spark, t.transform_configs, t.transform_mappings, SHIPMENT_FEED,
                       {"shipments": t.shipments}, new_work_dir(spark, "transformations"))
    return outputs["shipment_clean"]


# -- validation runs --------------------------------------------------------------------

def _validation_run(spark: SparkSession, tables_dir: str) -> tuple[LandingZone, dict[str, DataFrame], str]:
    from feedcheck.plans.landing_jobs import validate_zone
    from feedcheck.session import new_work_dir

    zone = landing_zone(spark, tables_dir)
    root = new_work_dir(spark, "validation")
    return zone, validate_zone(zone, root), root


def validate_landing_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every listed file (first failing code, or 0), written with its findings."""
    _, written, _ = _validation_run(spark, tables_dir)
    return written["verdicts"].select("path", "feed", "code", "column_name", "message")


def landing_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every evaluated rule per eligible file and column with its violation count, as written."""
    _, written, _ = _validation_run(spark, tables_dir)
    return written["findings"]


def verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per feed and status code after validating the landing zone."""
    zone = landing_zone(spark, tables_dir)
    return validation.verdict_summary(validation.verdicts(zone), zone.files)


def load_accepted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per accepted file into its feed's typed table."""
    from feedcheck.plans.landing_jobs import load_accepted

    zone, written, root = _validation_run(spark, tables_dir)
    ledger = load_accepted(zone, written["verdicts"], root)
    return ledger.select("path", "feed", "file_format", "rows_loaded")


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of eligible CSV files that break row rules, with the codes they break."""
    from feedcheck.plans.landing_jobs import quarantine
    from feedcheck.session import new_work_dir

    bad = quarantine(landing_zone(spark, tables_dir), new_work_dir(spark, "quarantine"))
    return bad.select("path", "line_no", "codes")


def run_order_transformations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned EMEA order table built from accepted order files through its config."""
    from feedcheck.operators.landing import feed_rows
    from feedcheck.plans.transform_jobs import run_feed
    from feedcheck.session import new_work_dir

    t = Tables(spark, tables_dir)
    zone = landing_zone(spark, tables_dir)
    accepted = validation.verdicts(zone).where((F.col("code") == 0) & (F.col("feed") == ORDER_FEED))
    accepted = materialize(accepted.join(zone.csv_files.select("path"), "path", "left_semi"))
    columns = [r["column_name"] for r in zone.rules.where(F.col("feed") == ORDER_FEED).orderBy("ordinal").collect()]
    rows = feed_rows(zone, columns, accepted).drop("header", "path", "line_no")
    outputs = run_feed(spark, t.transform_configs, t.transform_mappings, ORDER_FEED, {ORDER_FEED: rows},
                       new_work_dir(spark, "transformations"))
    return outputs["order_clean"]


# -- profiling --------------------------------------------------------------------------

def suggest_dictionary_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft dictionary rules per feed column from the CSV files that passed validation."""
    from feedcheck.operators.profiling import suggest_rules

    zone = landing_zone(spark, tables_dir)
    accepted = materialize(validation.verdicts(zone).where("code = 0").select("path"))
    return suggest_rules(zone, accepted)


def detect_anomalous_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkable CSV files whose row count, null rate or violation rate is far from their feed's norm."""
    from feedcheck.operators.profiling import anomalous_files

    zone = landing_zone(spark, tables_dir)
    stats = materialize(rules.rule_stats(zone))
    return anomalous_files(materialize(validation.verdicts(zone, stats)), stats)


def upsert_shipment_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every shipment after upserting each extract file in order."""
    from feedcheck.plans.shipment_jobs import upsert_latest
    from feedcheck.session import new_work_dir

    shipments = Tables(spark, tables_dir).shipments
    rows = shipments.select("shipment_id", "source_file", *LATEST_COLUMNS)
    return upsert_latest(spark, rows, new_work_dir(spark, "shipment_state"), columns=LATEST_COLUMNS)


def shipment_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status of every shipment with the time it held, from all extract files."""
    from feedcheck.plans.shipment_jobs import update_status_history
    from feedcheck.session import new_work_dir

    return update_status_history(spark, Tables(spark, tables_dir).shipments, new_work_dir(spark, "shipment_status"))


RATE_FEED = "AMER_FIN_FX_RATES"


def shipment_freight_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipment row's freight amount in US dollars, at the rates delivered to the landing zone."""
    from feedcheck.operators.landing import feed_rows
    from feedcheck.operators.shipments import daily_rates, freight_in_usd

    t = Tables(spark, tables_dir)
    zone = landing_zone(spark, tables_dir)
    lines = feed_rows(zone, ["rate_date", "currency", "rate_to_usd"], zone.csv_files.where(F.col("feed") == RATE_FEED))
    lines = lines.join(t.landing_files.select("path", "modified_at"), "path")
    return freight_in_usd(t.shipments, daily_rates(lines, t.currency_map), t.currency_map)


def repair_carrier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored carrier history with at most one valid version of a carrier on each day, as a new version."""
    from feedcheck.operators.history import repair_history
    from feedcheck.session import new_work_dir
    from feedcheck.sources.sinks import VersionedTable

    table = VersionedTable(spark, new_work_dir(spark, "repaired_history"))
    return table.write(repair_history(Tables(spark, tables_dir).carrier_history))


def carrier_changes_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business columns of each carrier that changed from one snapshot to the next."""
    from feedcheck.operators.history import changed_columns

    columns = ["carrier_name", "country", "mode", "payment_terms", "credit_limit", "contact_email"]
    return changed_columns(Tables(spark, tables_dir).carrier_snapshots, columns)


#: Plain numbers with up to two decimals, and European notation with exactly two.
PLAIN_AMOUNT, EUROPEAN_AMOUNT = "0.##", "#.##0,00"


def reformat_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and amounts of the EMEA order feed in European notation (null when they do not fit)."""
    from feedcheck.operators.landing import feed_rows
    from feedcheck.operators.transform import derive_columns as derive

    zone = landing_zone(spark, tables_dir)
    names = {"weight_kg": "weight_text", "amount": "amount_text"}
    rows = feed_rows(zone, list(names), zone.csv_files.where(F.col("feed") == ORDER_FEED))
    mappings = [{"command": "REFORMAT", "mapping_order": 1, "dependent_column": source, "output_column": output,
                 "existing_format": PLAIN_AMOUNT, "required_format": EUROPEAN_AMOUNT} for source, output in names.items()]
    return derive(rows, mappings).select("path", "line_no", "weight_kg", "weight_text", "amount", "amount_text")


def rules_blocking_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that break each dictionary rule, and those that break nothing else."""
    zone = landing_zone(spark, tables_dir)
    return validation.blocking_rules(validation.landing_findings(zone, materialize(rules.rule_stats(zone))), zone.routes)


def feed_rule_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per feed, arrival day, column and rule, with the rows checked."""
    zone = landing_zone(spark, tables_dir)
    stats = materialize(rules.rule_stats(zone))
    files = zone.files.select("path", "modified_at").join(zone.routes.select("path", "feed"), "path")
    row_counts = stats.where("column_name IS NULL").select("path", "data_rows")
    return validation.rule_trend(validation.landing_findings(zone, stats), files, row_counts)


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for which a feed delivered no file that passes validation."""
    return validation.delivery_gaps(materialize(validation.verdicts(landing_zone(spark, tables_dir))))


def find_column_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of all feeds whose values nearly all occur in another column."""
    from feedcheck.functions.text import is_blank
    from feedcheck.operators.profiling import column_references

    zone = landing_zone(spark, tables_dir)
    landed = zone.parsed_rows().where(~is_blank(F.col("column_name"))).join(zone.csv_files, "path").select(
        "feed", "column_name", "value")
    texts = [c for c, kind in zone.typed_rows.dtypes if kind == "string" and c != zone.source_column]
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts]))
    return column_references(landed.unionByName(zone.typed_rows.select(F.lit(SHIPMENT_FEED).alias("feed"), cells)))


#: Business dates of the shipment files that the sender recalled.
RECALLED_DAYS = datetime.date(2024, 3, 11), datetime.date(2024, 3, 17)


def recall_shipment_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments with a row in the recalled files, and the version each has after the recall."""
    from feedcheck.operators.landing import business_date
    from feedcheck.plans.shipment_jobs import recall_effects, recall_files, upsert_latest
    from feedcheck.session import new_work_dir

    rows = Tables(spark, tables_dir).shipments.select("shipment_id", "source_file", *LATEST_COLUMNS)
    recalled = materialize(rows.select("source_file").distinct().where(business_date("source_file").between(*RECALLED_DAYS)))
    root = new_work_dir(spark, "shipment_state")
    upsert_latest(spark, rows, root, columns=LATEST_COLUMNS)
    recall_files(spark, rows, recalled, root, columns=LATEST_COLUMNS)
    return recall_effects(rows, recalled)
