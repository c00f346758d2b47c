"""Quality rules for documents, backed by the record of the host that served them.

Each document is measured by itself: length, symbols, repeated lines and repeated phrases. Failures
are then counted by host, and a host's failure rate is drawn towards that of all hosts by a beta
prior fitted to them, so that a host with few documents isn't judged by chance. Documents of a host
that fails nearly always are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.sources.sinks import materialize

#: Characters that mark markup, templates and other remains rather than prose.
SYMBOLS = "#*$%&|<>"
#: A document of fewer words is too short to judge as prose.
MIN_WORDS = 50
#: Largest share of words within a three-word phrase that the document repeats.
MAX_REPEATED = 0.5
#: Largest number of symbols for each character of a word.
MAX_SYMBOLS = 0.1
#: Hosts are rejected above this failure rate, as drawn towards the rate of all hosts.
MAX_HOST_RATE = 0.8

_SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered(starts: Column) -> Column:
    """Number of words within the three-word windows that begin at ``starts``."""
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of ``MEASURES``, each a long.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line; ``n_repeat_words`` counts words within three-word windows found at least twice.
    Null counts as empty text: all counts are 0.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    measured = docs.withColumns({
        "_words": F.transform(F.filter(F.split(body, _SPACE), lambda w: w != ""), lambda w: F.xxhash64(w)),
        "_lines": lines,
        "word_chars": F.length(F.regexp_replace(body, _SPACE, "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long"),
    })
    # Each window is its hash with its position in the low bits: sorting brings equal windows together.
    measured = measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_bits": F.length(F.bin(F.size("_words"))),
    }).drop("_lines")
    hashed = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.call_function(
            "shiftleft", F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")
        ).bitwiseOR(i.cast("long")))
    measured = measured.withColumn("_windows", F.sort_array(hashed)).drop("_words")

    def same(a: Column, b: Column) -> Column:
        high = lambda x: F.call_function("shiftright", x, F.col("_bits"))
        return F.coalesce(high(a) == high(b), F.lit(False))

    repeated = F.filter("_windows", lambda x, i: same(x, F.get("_windows", i + 1)) | same(x, F.get("_windows", i - 1)))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    return (measured.withColumn("_repeated", F.transform(repeated, lambda x: x.bitwiseAND(low)))
            .withColumn("n_repeat_words", _covered(F.col("_repeated")).cast("long"))
            .drop("_windows", "_bits", "_repeated"))


def _fails_base() -> Column:
    repeats = F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeats


def _fails() -> Column:
    return _fails_base() | (F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars"))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Documents, failures and shrunken failure rate of each host (null is a host of its own).

    The prior is the beta distribution with the mean and variance of the hosts' rates, less the part
    of that variance which chance explains. Hosts that differ no more than by chance all get the
    common rate.
    """
    hosts = materialize(measured.groupBy(F.col(host).alias("host"))
                        .agg(F.count("*").alias("n_docs"), F.count_if(_fails()).alias("n_failed")))
    total = hosts.agg(
        F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts"),
        F.sum(F.col("n_docs") ** 2).alias("squares"),
        F.sum(F.col("n_failed") ** 2 / F.col("n_docs")).alias("between")).first()
    if not total.docs:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = total.failed / total.docs
    chance = mean * (1 - mean)
    spread = total.between - total.docs * mean**2 - (total.hosts - 1) * chance
    variance = max(spread / max(total.docs - total.squares / total.docs, 1.0), 1e-6)
    weight = max(chance / variance - 1, 1.0)
    return hosts.withColumn("rate", (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight))


def judge_measured(measured: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` (from ``measure_text``) with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words or mostly repeated phrases. ``kept`` is false for
    those, for documents full of symbols and for all documents of a host whose shrunken failure rate
    is above ``MAX_HOST_RATE``.
    """
    bad = host_rates(measured, host).where(F.col("rate") > MAX_HOST_RATE).select(
        F.col("host").alias("_host"), F.lit(True).alias("_bad"))
    return (measured.join(bad, F.col(host).eqNullSafe(F.col("_host")), "left")
            .withColumn("base_failed", _fails_base())
            .withColumn("kept", ~_fails() & F.col("_bad").isNull())
            .drop("_host", "_bad"))


def drop_low_quality(docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``judge_measured`` keeps, with the columns of ``docs``."""
    key = F.xxhash64(doc_id, host, text)
    # Written before it is filtered: a filter would be pushed below the measures and compute them again.
    measured = materialize(measure_text(docs.select(key.alias("_row"), host, text), text).drop(text))
    rejected = materialize(judge_measured(measured, host).where("not kept").select("_row").distinct())
    return docs.withColumn("_row", key).join(rejected, "_row", "left_anti").drop("_row")
