"""Phrases whose words stand together far more often than their counts suggest, for each language.

Phrases grow from their first words, best first. The count of a phrase's beginning bounds the score of all
that it can grow into, as no phrase is more frequent than its beginning. So the texts are read once for words
and once for pairs. A third pass counts only triples whose beginning could still reach the best scores, and
those around a pair that has reached them, as a pair gives way to a longer phrase that it mostly stands in.
A language is settled once enough phrases score at least as well as anything not counted; for the others, the
frontier moves down and the texts are read again.

Words are 64-bit hashes that include the language. Sets of words and pairs reach the tasks as bit tables of a
fixed size. A table may also admit what isn't in the set: that is counted too, which changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.llm.words import find_words, hash_words, mix, texts_of
from feedcheck.sources.sinks import materialize

#: Occurrences that a phrase needs, and phrases returned for each language.
MIN_COUNT, BEST = 10, 2000
#: A pair gives way to a longer phrase that has at least so many of each 100 of its occurrences.
WITHIN = 50
#: Score of phrases whose words never stand apart.
WHOLE = 1_000_000
#: Pairs whose score the first frontier reaches, and by how much this grows for languages not settled then.
REACH, FURTHER = 2 * BEST, 8
#: Bits in a table of hashes, as a power of 2. Such a table has 8 MB.
TABLE_BITS = 26
#: Words whose phrases are counted together before they are sent on.
BLOCK_WORDS = 1_500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False


def _has(table: np.ndarray, word: np.ndarray, following: np.ndarray | None = None) -> np.ndarray:
    """Whether a word, or a pair of words, may be in the set of a table made by ``_table``."""
    at = word if following is None else word ^ (following >> np.uint64(1))
    at = at >> np.uint64(64 - TABLE_BITS)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _table(rows: DataFrame, word: str, following: str | None = None) -> np.ndarray:
    """The words or pairs of ``rows`` as a table of bits; Spark puts it together, whatever their number."""
    at = F.col(word) if following is None else F.col(word).bitwiseXOR(F.shiftrightunsigned(following, 1))
    at = F.shiftrightunsigned(at, 64 - TABLE_BITS)
    bit = F.expr("shiftleft(1L, cast(at & 63 AS int))")
    found = (rows.select(at.alias("at")).groupBy(F.shiftrightunsigned("at", 6).alias("slot"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def _count(docs: DataFrame, size: int, counted: Callable[..., np.ndarray]) -> DataFrame:
    """``w0, w1, .., n``: phrases of ``size`` words for which ``counted`` is true, if they are frequent."""
    names = [f"w{i}" for i in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, piece in _blocks(batches):
            first = np.flatnonzero(piece[: max(len(piece) - size + 1, 0)] == piece[size - 1 :])
            phrase = [hashes[first + i] for i in range(size)]
            own = counted(*phrase)
            phrase, key = [x[own] for x in phrase], np.zeros(int(own.sum()), np.uint64)
            for x in phrase:
                key = mix(key + x)
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            yield pa.record_batch({**{k: x[at].view(np.int64) for k, x in zip(names, phrase)}, "n": n.astype(np.int64)})

    found = docs.select("key", "text").mapInArrow(count, ", ".join(f"{x} long" for x in [*names, "n"]))
    return found.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _read(texts, langs: np.ndarray):
    """Each word's hash, the piece of text that it is in, and where it stands in the lower-cased texts."""
    texts = texts._replace(data=_LOWER[texts.data])
    words = find_words(texts, _IN_WORD)
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    # Breaks before a word tell the pieces of a text apart; a new text counts as one more.
    piece = np.append(0, np.cumsum(_BREAKS[texts.data]))[words.starts] + row
    return mix(hash_words(texts, words) ^ langs[texts.first + row]), piece, (texts, words)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words' hashes and pieces of many texts together. Texts are hashed few at a time, which takes far more memory."""
    hashes, pieces, size, following = [], [], 0, 0
    for batch in batches:
        langs = batch["key"].to_numpy().view(np.uint64)
        for texts in texts_of(batch["text"]):
            own, piece, _ = _read(texts, langs)
            if len(own):
                hashes.append(own)
                pieces.append(piece + following)
                size, following = size + len(own), pieces[-1][-1] + 1
            if size >= BLOCK_WORDS:
                yield np.concatenate(hashes), np.concatenate(pieces)
                hashes, pieces, size = [], [], 0
    if size:
        yield np.concatenate(hashes), np.concatenate(pieces)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, hash, n`` for all words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part in count_parts(batches):
            parts, size = [*parts, part], size + len(part)
            if size >= BLOCK_WORDS // 4:
                yield from together(parts)
                parts, size = [], 0
        if parts:
            yield from together(parts)

    def together(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        found = pa.Table.from_batches(parts).group_by(["lang", "word", "hash"], use_threads=False).aggregate([("n", "sum")])
        return found.rename_columns({"n_sum": "n"}).select(["lang", "word", "hash", "n"]).to_batches()

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["key"].to_numpy().view(np.uint64)
            for part in texts_of(batch["text"]):
                hashes, _, (texts, words) = _read(part, langs)
                known, at, n = np.unique(hashes, return_index=True, return_counts=True)
                row = np.searchsorted(words.rows, at, "right") - 1
                spans = zip(words.starts[at].tolist(), words.ends[at].tolist())
                data = texts.data.tobytes()
                yield pa.record_batch({
                    "lang": batch["lang"].take(pa.array(texts.first + row)),
                    "word": pa.array([data[a:b] for a, b in spans], pa.binary()).cast(pa.string()),
                    "hash": known.view(np.int64), "n": n.astype(np.int64)})

    found = docs.select("lang", "key", "text").mapInArrow(count, "lang string, word string, hash long, n long")
    return found.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _score(whole: str, left: str, right: str) -> Column:
    """``WHOLE * whole² / (left * right)``, rounded down; the products may pass 64 bits."""
    n, a, b = (f"cast({x} AS decimal(38, 0))" for x in (whole, left, right))
    return F.expr(f"({n} * {n} * {WHOLE}) div ({a} * {b})")


def _least_scores(pairs: DataFrame, reach: int) -> DataFrame:
    """``lang, least``: the score of each language's pair number ``reach``, or 0 if it has fewer."""
    by_score = pairs.groupBy("lang", "score").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    better = by_score.withColumn("better", F.sum("n").over(order))
    return better.groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("better") >= reach, F.col("score"))), F.lit(0)).alias("least"))


def _grow(docs: DataFrame, pairs: DataFrame, least: DataFrame) -> DataFrame:
    """All phrases that score at least ``least`` and don't give way to a longer one."""
    context = docs.sparkSession.sparkContext
    pairs = pairs.join(least, "lang")
    best = pairs.where("score >= least")
    # A triple scores at most the share of its first word's occurrences that its first two words have.
    begins = pairs.where("bound >= least OR score >= least")
    known, open_, reached = (context.broadcast(_table(x, "w0", "w1")) for x in (pairs, begins, best))

    def counted(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        return _has(known.value, a, b) & _has(known.value, b, c) & (_has(open_.value, a, b) | _has(reached.value, b, c))

    triples = materialize(_count(docs, 3, counted))
    begin = pairs.select("lang", "least", "w0", "w1", F.col("n").alias("n01"), F.col("l").alias("n0"))
    end = pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("n").alias("n12"), F.col("r").alias("n2"))
    scored = (triples.join(begin, ["w0", "w1"]).join(end, ["w1", "w2"])
              .withColumns({"early": _score("n", "n0", "n12"), "late": _score("n", "n01", "n2")}))
    early = F.col("early") <= F.col("late")
    scored = scored.select("lang", "least", "w0", "w1", "w2", "n", F.when(early, F.col("n0")).otherwise(F.col("n01")).alias("l"),
                           F.when(early, F.col("n12")).otherwise(F.col("n2")).alias("r"), F.least("early", "late").alias("score"))
    longer = triples.select("w0", "w1", "n").unionByName(triples.select(F.col("w1").alias("w0"), F.col("w2").alias("w1"), "n"))
    longer = longer.groupBy("w0", "w1").agg(F.max("n").alias("longer"))
    alone = best.join(longer, ["w0", "w1"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {WITHIN} * n"))
    columns = ["lang", "w0", "w1", "w2", "n", "l", "r", "score"]
    return (alone.withColumn("w2", F.lit(None).cast("long")).select(*columns)
            .unionByName(scored.where("score >= least").select(*columns)))


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``BEST`` phrases of two or three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, and these into words at spaces
    and tabs. ``a`` counts a phrase within pieces, at least ``MIN_COUNT`` times, overlaps included; ``l`` and
    ``r`` count the two parts of its worst cut, by ``score``: a million times a² / (l r), rounded down. ``n``
    counts all words of the language. A pair is left out if at least half of its occurrences lie in one longer
    phrase. Ties go to the more frequent phrase, then to the first by UTF-8 bytes. Null text is empty, and a
    null language is ``und``. Repeated rows count each time.
    """
    name = F.coalesce(F.col(lang), F.lit("und"))
    docs = docs.select(name.alias("lang"), F.xxhash64(name).alias("key"), F.col(text).alias("text"))
    words = materialize(count_words(docs))
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= MIN_COUNT)
    known = docs.sparkSession.sparkContext.broadcast(_table(frequent, "hash"))
    pairs = _count(docs, 2, lambda a, b: _has(known.value, a) & _has(known.value, b))
    pairs = (pairs.join(frequent.select("lang", F.col("hash").alias("w0"), F.col("n").alias("l")), "w0")
             .join(frequent.select(F.col("hash").alias("w1"), F.col("n").alias("r")), "w1"))
    pairs = materialize(pairs.withColumns({"score": _score("n", "l", "r"), "bound": F.expr(
        f"cast(n AS decimal(38, 0)) * {WHOLE} div cast(l AS decimal(38, 0))")}))
    settled, reach = [], REACH
    while True:
        least = materialize(_least_scores(pairs, reach))
        found = materialize(_grow(docs, pairs, least))
        enough = (least.join(found.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
                  .where(f"least = 0 OR found >= {BEST}").select("lang"))
        settled.append(found.join(enough, "lang", "left_semi"))
        pairs = materialize(pairs.join(enough, "lang", "left_anti"))
        if pairs.isEmpty():
            break
        reach *= FURTHER
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    # Phrases are put into words only if their counts are among the best; equal ones are told apart by their words.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    found = found.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= BEST).drop("rank")
    for i in range(3):
        found = found.join(frequent.select(F.col("hash").alias(f"w{i}"), F.col("word").alias(f"word{i}")), f"w{i}", "left")
    found = found.withColumn("phrase", F.concat_ws(" ", "word0", "word1", "word2"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return found.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
        F.col("total").alias("n"), "score")
