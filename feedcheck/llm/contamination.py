"""Documents that hold passages of benchmark items, found by winnowing.

Each text keeps few of its phrase hashes: the least in every window of neighbouring phrases. A span of
``WINDOW`` words that a document shares with an item has a whole window of phrases in it, so both keep
at least one hash in common there. Each hash travels with the words around it that such a span can
reach. A hash that an item has too is a hit; comparing the words around it extends the hit to the span,
so texts are neither shuffled nor read again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.functions.joins import checked_broadcast
from feedcheck.sources.sinks import materialize

#: Words in a row that an item and a document must share; items with fewer must occur whole.
WINDOW = 13
#: Words in a hashed phrase. One hash is kept of every ``WINDOW - PHRASE + 1`` neighbouring phrases.
PHRASE = 5
#: A document is contaminated if at least one in so many of its words is hit.
HIT_SHARE = 20

_OTHERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Low bits of a fingerprint that hold its place; the others are of the phrase's hash.
_PLACE_BITS = 31


def _words(text: Column) -> Column:
    """Runs of letters and digits and of all that isn't ASCII."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _OTHERS), lambda w: w != "")


def _word_hashes(text: Column) -> Column:
    """Hashes of the words, with A-Z lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(_words(lower), lambda w: F.xxhash64(w))


def _from(array: str, less: int) -> Column:
    """``array`` without its last ``less`` elements."""
    return F.slice(array, F.lit(1), F.greatest(F.size(array) - less, F.lit(0)))


def _begin(place: Column) -> Column:
    """First word that a span of ``WINDOW`` words with the phrase at ``place`` in it can have."""
    return F.greatest(place - (WINDOW - PHRASE), F.lit(0))


def _around(words: Column, place: Column) -> Column:
    """The words of all spans of ``WINDOW`` words that have the phrase at ``place`` in them."""
    return F.slice(words, _begin(place) + 1, place + WINDOW - _begin(place))


def _fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """``key, print, place, around`` for the least phrase hash of each window of phrases in ``words``."""
    hashed = F.transform(_from("words", PHRASE - 1), lambda _, i: F.xxhash64(
        *[F.get("words", i + k) for k in range(PHRASE)]).bitwiseAND(-(2**_PLACE_BITS)).bitwiseOR(i.cast("long")))
    rows, width, window = rows.withColumn("_least", hashed), 1, WINDOW - PHRASE + 1
    while width < window:
        # The least of a window is the lesser of two shorter windows' that cover it.
        step = min(width, window - width)
        rows = rows.withColumn("_least", F.transform("_least", lambda x, i: F.least(x, F.get("_least", i + step))))
        width += step
    marks = F.transform(F.array_distinct(_from("_least", window - 1)), lambda x: F.struct(
        F.shiftright(x, _PLACE_BITS).alias("print"), x.bitwiseAND(2**_PLACE_BITS - 1).cast("int").alias("place")))
    marks = F.transform(marks, lambda x: F.struct(x["print"], x["place"], _around(F.col("words"), x["place"]).alias("around")))
    # explode() would first filter on the array's size, computing it anew in the filter.
    return rows.select(key, F.explode_outer(marks).alias("mark")).where("mark is not null").select(
        key, F.col("mark.print").alias("print"), F.col("mark.place").alias("place"), F.col("mark.around").alias("around"))


def _phrases(rows: DataFrame, lengths: list[int], key: str) -> DataFrame:
    """``key, print, start, stop`` for each run of ``words`` that is as long as one of ``lengths``."""
    def runs(n: int) -> Column:
        return F.transform(_from("words", n - 1), lambda _, i: F.struct(
            F.xxhash64(F.lit(n), *[F.get("words", i + k) for k in range(n)]).alias("print"),
            i.alias("start"), (i + n).alias("stop")))

    return rows.select(key, F.explode_outer(F.concat(*map(runs, lengths))).alias("run")).where(
        "run is not null").select(key, "run.*")


def _extend(hits: DataFrame) -> DataFrame:
    """``_row, ids, start, stop``: the words around each hit that equal the item's, if they are enough."""
    at = F.col("place") - _begin(F.col("place"))
    apart = F.filter(F.sequence(F.lit(0), F.size("around") - 1), lambda i: ~F.coalesce(
        F.get("around", i) == F.get("words", F.col("item_place") - at + i), F.lit(False)))
    before = F.array_max(F.filter("apart", lambda i: i <= at))
    after = F.array_min(F.filter("apart", lambda i: i > at))
    return hits.withColumn("apart", apart).select(
        "_row", "ids", (_begin(F.col("place")) + F.coalesce(before + 1, F.lit(0))).alias("start"),
        (_begin(F.col("place")) + F.coalesce(after, F.size("around"))).alias("stop"),
    ).where(F.col("stop") - F.col("start") >= WINDOW)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (longs), ``items`` (the ids found) and ``contaminated``.

    A word is hit if it lies in an occurrence of ``WINDOW`` consecutive words of an item, or of a
    shorter item as a whole. Null and empty texts have no words and hit nothing; an item without an
    id counts in ``n_hit`` but isn't listed. Columns with one of the four names are replaced.
    """
    items = materialize(
        benchmark.select(F.col(item_id).alias("id"), _word_hashes(F.col(item_text)).alias("words"))
        .where(F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids"))
        .withColumn("item", F.xxhash64("words")))
    rows = docs.select(F.xxhash64(doc_id, text).alias("_row"), _word_hashes(F.col(text)).alias("words"))
    marks = materialize(_fingerprints(items.where(F.size("words") >= WINDOW), "item")
                        .select("item", "print", F.col("place").alias("item_place")))
    hits = _extend(_fingerprints(rows, "_row").join(checked_broadcast(marks), "print")
                   .join(checked_broadcast(items), "item"))
    short = items.where(F.size("words") < WINDOW)
    lengths = sorted(n for (n,) in short.select(F.size("words")).distinct().collect())
    if lengths:
        # Of an item's phrases, the one as long as the item is the item.
        whole = materialize(_phrases(short, lengths, "item").join(short, "item")
                            .where(F.col("stop") - F.col("start") == F.size("words")).select("ids", "print"))
        hits = hits.unionByName(_phrases(rows, lengths, "_row").join(checked_broadcast(whole), "print").drop("print"))
    found = hits.groupBy("_row").agg(
        F.collect_set(F.struct("start", "stop")).alias("_runs"), F.flatten(F.collect_set("ids")).alias("_ids"))
    places = F.flatten(F.transform("_runs", lambda r: F.sequence(r["start"], r["stop"] - 1)))
    # Words are counted before the join, which then moves no text that the caller doesn't ask for.
    return (docs.drop("n_words", "n_hit", "items", "contaminated")
            .withColumns({"_row": F.xxhash64(doc_id, text), "n_words": F.size(_words(F.col(text))).cast("long")})
            .join(found, "_row", "left")
            .withColumns({
                "n_hit": F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).cast("long"),
                "items": F.coalesce(F.array_distinct("_ids"), F.array().cast("array<long>")),
            }).withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))
            .drop("_row", "_runs", "_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``find_contamination`` doesn't mark, with the columns of ``docs``."""
    key = F.xxhash64(doc_id, text)
    found = find_contamination(docs.select(key.alias("_key"), doc_id, text), benchmark, text, doc_id)
    # Written before it is filtered: a filter would be pushed below the comparison and repeat it.
    marked = materialize(found.select("_key", "contaminated")).where("contaminated").select("_key").distinct()
    return docs.withColumn("_key", key).join(materialize(marked), "_key", "left_anti").drop("_key")
