"""Allow and block rules for URLs, matched by a sorted sweep over reversed-host keys.

A rule names a host and a path prefix; it fits that host and all its subdomains. Hosts are
compared by their reversed labels (``org.example``), so "this host and below" is a prefix, and a
path prefix is an interval in byte order. Sweeping the sorted URLs and interval ends of one host
keeps a stack of the rules that are open: a running sum gives the stack's height, and the last rule
opened at that height is its top, the longest rule that fits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: URLs swept together. A host with more is dealt over several sweeps, each with all of its rules.
URLS_PER_SWEEP = 500

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_OPENS, _URL, _CLOSES = 0, 1, 2


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty for null and for text without ``://``."""
    host = F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``(host, path)`` of ``urls``.

    ``urls`` has ``host`` and ``path``, ``rules`` has ``host``, ``path`` and ``verdict``. Returns
    ``host, path, rule, verdict`` for the pairs that a rule fits; ``rule`` is the rule's host and
    path. Of rules with the same host and path, one that blocks wins. Rules with a null host or path
    fit nothing. An empty table on either side gives an empty result.
    """
    rules = (
        rules.where("host is not null and path is not null")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(_reversed_host("host").alias("site"), F.concat("host", "path").alias("rule"),
                F.col("path").alias("prefix"), "verdict")
    )
    sites = rules.groupBy("site").agg(F.count("*").alias("n_rules"),
                                      F.max(F.size(F.split("site", r"\."))).alias("labels"))
    deepest = sites.agg(F.max("labels")).first()[0] or 0
    labels = F.reverse(F.split("host", r"\."))
    # One row for the host and each parent domain that can have rules.
    probes = (
        urls.select("host", "path").distinct()
        .withColumn("labels", F.slice(labels, 1, max(deepest, 1)))
        .select("host", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("labels")),
            lambda n: F.array_join(F.slice("labels", F.lit(1), n), "."))).alias("site"))
        .join(sites.select("site", "n_rules"), "site")
    )
    sweeps = probes.groupBy("site").agg(
        F.ceil(F.count("*") / F.greatest(F.lit(URLS_PER_SWEEP), F.first("n_rules"))).cast("int").alias("sweeps"))
    key = F.col("path").cast("binary")
    prefix = F.col("prefix").cast("binary")
    none = F.lit(None).cast("string")
    rules = rules.join(sweeps, "site").withColumn("sweep", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)))
    events = (
        probes.join(sweeps, "site")
        .select("site", F.pmod(F.xxhash64("host", "path"), "sweeps").cast("int").alias("sweep"), key.alias("key"),
                F.lit(_URL).alias("kind"), "host", "path", none.alias("rule"), none.alias("verdict"))
        .unionByName(rules.select("site", "sweep", prefix.alias("key"), F.lit(_OPENS).alias("kind"),
                                  none.alias("host"), none.alias("path"), "rule", "verdict"))
        # No UTF-8 text holds the byte FF, so this key follows everything that begins with the prefix.
        .unionByName(rules.select("site", "sweep", F.concat(prefix, F.lit(b"\xff")).alias("key"),
                                  F.lit(_CLOSES).alias("kind"), none.alias("host"), none.alias("path"),
                                  none.alias("rule"), none.alias("verdict")))
    )
    so_far = (Window.unboundedPreceding, Window.currentRow)
    sweep = Window.partitionBy("site", "sweep").orderBy("key", "kind").rowsBetween(*so_far)
    level = Window.partitionBy("site", "sweep", "height").orderBy("key", "kind").rowsBetween(*so_far)
    step = F.when(F.col("kind") == _OPENS, 1).when(F.col("kind") == _CLOSES, -1).otherwise(0)
    opened = F.when(F.col("kind") == _OPENS, F.struct(F.length("rule").alias("length"), "rule", "verdict"))
    return (
        events.withColumn("height", F.sum(step).over(sweep))
        .withColumn("top", F.last(opened, ignorenulls=True).over(level))
        .where((F.col("kind") == _URL) & (F.col("height") > 0))
        .groupBy("host", "path").agg(F.max("top").alias("top"))
        .select("host", "path", "top.rule", "top.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each row's URL.

    A URL that no rule fits, a null URL and text without ``://`` have a null ``rule`` and the
    ``default`` verdict. Columns of ``pages`` that have one of the four names are replaced; all rows
    are kept, repeated ones too.
    """
    rows = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    found = match_url_rules(rows, rules)
    return (rows.join(found, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
