"""Validation jobs: judge a typed table or a whole landing zone and write the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.operators import routing, rules


class ValidationFailed(RuntimeError):
    """Raised by a gate when a rule has violations."""

    def __init__(self, message: str, findings: DataFrame):
        super().__init__(message)
        self.findings = findings


def table_findings(table: DataFrame, dictionary: DataFrame, feed: str) -> DataFrame:
    """``(column_name, rule, violations, code)`` for every rule of ``feed`` that is on
    for a column of ``table``; uniqueness is judged across the whole table."""
    normalized = routing.normalize_dictionary(dictionary.where(F.col("feed") == feed))
    present = set(table.columns)
    feed_rules = [r.asDict() for r in normalized.collect() if r["column_name"] in present]
    if not feed_rules:
        return table.sparkSession.createDataFrame([], "column_name string, rule string, violations bigint, code int")
    stats = rules.typed_rule_stats(table, feed_rules, [])
    params = table.sparkSession.createDataFrame(
        [(r["column_name"], r["data_type"], r["data_format"], r["nullable"], r["is_unique"], r["allowed_values"],
          r["denied_values"], r["min_value"], r["max_value"], r["max_length"]) for r in feed_rules],
        "column_name string, data_type string, data_format string, nullable boolean, is_unique boolean, "
        "allowed_values array<string>, denied_values array<string>, min_value string, max_value string, "
        "max_length int",
    )
    stats = stats.join(F.broadcast(params), "column_name")
    stats = stats.withColumn("path", F.lit(None).cast("string")).withColumn("ordinal", F.lit(None).cast("int")) \
        .withColumn("position", F.lit(None).cast("int"))
    return rules.findings(stats).select("column_name", "rule", "violations", "code")


def assert_no_violations(findings: DataFrame) -> None:
    """The gate: raise when any rule has violations above 0."""
    bad = findings.where("violations > 0").limit(20).collect()
    if bad:
        listed = ", ".join(f"{r['column_name']}:{r['rule']}={r['violations']}" for r in bad)
        raise ValidationFailed(f"rules with violations: {listed}", findings)


def validate_table(table: DataFrame, dictionary: DataFrame, feed: str, gate: bool = True) -> DataFrame:
    """Findings of a typed table against a feed's dictionary; with ``gate`` raise on violations."""
    findings = table_findings(table, dictionary, feed)
    if gate:
        assert_no_violations(findings)
    return findings
