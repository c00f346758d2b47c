"""Periodic runs: stretches of a text that say the same few words over and over.

Each block of texts is compressed by Re-Pair: pairs of neighbouring symbols that occur more than once
become new symbols, the most frequent first, until no pair repeats. What is left of each text is then
joined pairwise to one symbol. A run lies across the middle of exactly one smallest symbol that holds it
whole, so it is enough to look for runs across the middle of each symbol once. They are then carried to
all places where the symbol stands, where those that a neighbouring word extends give way to the longer
run of a larger symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from feedcheck.llm.words import NOT_SPACE, Hasher, Texts, Words, find_words, hash_words, mix, ranges, texts_of

#: A run has at least so many words, and its period fits so often.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Periods that are tried together.
TRIED = 1_000_000

_RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
_NONE = np.zeros((3, 0), np.int64)


def _common(phrase: Hasher, a: np.ndarray, b: np.ndarray, limit: np.ndarray, ahead: bool) -> np.ndarray:
    """Equal words from ``a`` and ``b`` on, or before them, up to ``limit``."""
    low, high = np.zeros_like(limit), np.maximum(limit, 0)
    while (low < high).any():
        n = (low + high + 1) // 2
        same = phrase(a, a + n) == phrase(b, b + n) if ahead else phrase(a - n, a) == phrase(b - n, b)
        low, high = np.where(same, n, low), np.where(same, high, n - 1)
    return low


def _runs_across(phrase: Hasher, words: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray):
    """Runs within ``low[i]..high[i]`` that lie across ``middle[i]``: ``i``, first word, end and period of each."""
    size = high - low
    periods = np.where(size >= MIN_WORDS, size // MIN_PERIODS, 0)
    ends, found = np.cumsum(periods), []
    for first in range(0, int(ends[-1]) if len(ends) else 0, TRIED):
        at = np.arange(first, min(first + TRIED, ends[-1]))
        own = np.searchsorted(ends, at, "right")
        q, mid = at - (ends - periods)[own] + 1, middle[own]
        # With four periods in a run, two of them stand on one side of the middle.
        for begin in (mid, mid - 2 * q):
            inside = np.flatnonzero((begin >= low[own]) & (begin + 2 * q <= high[own]))
            inside = inside[words[begin[inside]] == words[begin[inside] + q[inside]]]
            x, p = begin[inside], q[inside]
            twice = phrase(x, x + p) == phrase(x + p, x + 2 * p)
            x, p, node = x[twice], p[twice], own[inside[twice]]
            start = x - _common(phrase, x, x + p, x - low[node], False)
            end = x + p + _common(phrase, x, x + p, high[node] - x - p, True)
            enough = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * p)
            found.append(np.stack([node, start, end, p])[:, enough])
    if not found:
        return np.zeros((4, 0), np.int64)
    found = np.concatenate(found, axis=1)
    # Multiples of a run's period give the same run: the smallest stays.
    found = found[:, np.lexsort(found[::-1])]
    return found[:, np.append(True, (found[:3, 1:] != found[:3, :-1]).any(axis=0))[: found.shape[1]]]


def _frequent_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace, none overlapping, and the number of each one's pair.

    Of overlapping pairs that repeat, the more frequent one is replaced.
    """
    places = np.flatnonzero(joined)
    pairs, pair, n = np.unique(symbols[places] << 32 | symbols[places + 1], return_inverse=True, return_counts=True)
    weight = np.full(len(symbols) + 1, -1)
    rank = np.where(n > 1, n << 32 | (mix(pairs.view(np.uint64)) >> np.uint64(32)).astype(np.int64), -1)
    weight[places + 1] = rank[pair]
    # Neighbours of equal weight are one word repeated: every other pair is taken there.
    first = np.flatnonzero(np.append(True, weight[1:] != weight[:-1]))
    value = np.concatenate([[-1], weight[first], [-1]])
    best = (value[1:-1] >= 0) & (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
    sizes = np.diff(np.append(first, len(weight)))
    taken = ranges(first[best], sizes[best])
    taken = taken[(taken - np.repeat(first[best], sizes[best])) % 2 == 0] - 1
    number = np.zeros(len(symbols), np.int64)
    number[places] = pair
    return taken, number[taken]


def find_runs(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """First word, length and period of all runs in texts whose words are ``rows[i]:rows[i + 1]``, sorted.

    A run has a smallest period of ``p`` words, at least ``MIN_PERIODS * p`` and ``MIN_WORDS`` words, and
    can't be extended within its text. Words count from the first text on.
    """
    n = len(hashes)
    if not n:
        return _NONE
    phrase = Hasher(hashes, 0xD6E8FEB86659FD93)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    symbols = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
    starts, known, found = np.arange(n), int(symbols.max()) + 1, []
    repeating = True
    while True:
        joined = row[starts[:-1]] == row[starts[1:]]
        if not joined.any():
            break
        if repeating:
            taken, pair = _frequent_pairs(symbols, joined)
            repeating = len(taken) > 0
        if not repeating:
            # Every other pair of each text; each is a symbol of its own.
            first = np.flatnonzero(np.append(True, ~joined))
            place = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
            taken = np.flatnonzero(joined & (place[:-1] % 2 == 0))
            pair = np.arange(len(taken))
        ends = np.append(starts[1:], n)
        _, sample, pair = np.unique(pair, return_index=True, return_inverse=True)
        low = starts[taken]
        node, start, end, period = _runs_across(
            phrase, hashes, low[sample], ends[taken[sample]], ends[taken[sample] + 1])
        if len(node):
            order, counts = np.argsort(pair, kind="stable"), np.bincount(pair)
            copies = order[ranges((np.cumsum(counts) - counts)[node], counts[node])]
            shift = low[copies] - np.repeat(low[sample][node], counts[node])
            start, end, period = (np.repeat(x, counts[node]) for x in (start, end, period))
            start, end = start + shift, end + shift
            own = row[start]
            longer = (start > rows[own]) & (hashes[start - 1] == hashes[start - 1 + period])
            longer |= (end < rows[own + 1]) & (hashes[np.minimum(end, n - 1)] == hashes[end - period])
            found.append(np.stack([start, end - start, period])[:, ~longer])
        symbols[taken] = known + pair
        known += len(sample)
        stay = np.ones(len(starts), bool)
        stay[taken + 1] = False
        symbols, starts = symbols[stay], starts[stay]
    return np.unique(np.concatenate([_NONE, *found], axis=1), axis=1)


def _without(texts: Texts, words: Words, runs: np.ndarray) -> pa.Array:
    """The texts with only the first period of each run, and the white space after each word that stays."""
    start, length, period = runs
    n, size = len(words.starts), len(texts.data)
    gone = np.cumsum(np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)) > 0
    gone = np.flatnonzero(gone[:n])
    row = np.searchsorted(words.rows, gone, "right") - 1
    after = np.minimum(np.append(words.starts, size)[gone + 1], texts.offsets[row + 1])
    stays = np.cumsum(np.bincount(words.starts[gone], minlength=size + 1) - np.bincount(after, minlength=size + 1)) == 0
    offsets = np.append(0, np.cumsum(stays[:size]))[texts.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[stays[:size]])]).cast(pa.string())


@F.arrow_udf(StructType().add("runs", ArrayType(_RUN)).add("text", StringType()))
def _collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        lists, out = [], []
        for texts in texts_of(column):
            words = find_words(texts, NOT_SPACE)
            runs = find_runs(hash_words(texts, words), words.rows)
            out.append(_without(texts, words, runs))
            bounds = np.searchsorted(runs[0], words.rows)
            place = runs[0] - words.rows[np.searchsorted(words.rows, runs[0], "right") - 1]
            items = pa.StructArray.from_arrays([pa.array(x) for x in (place, runs[1], runs[2])], ["start", "length", "period"])
            lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items))
        yield pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(out)], ["runs", "text"])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each periodic run cut to its first period, and ``runs``: start, length and period of each.

    Words are separated by ASCII white space and numbered from 0 in each text; runs are sorted by start,
    then period. Null text has no runs and becomes empty. A column named ``runs`` is replaced. Rows are
    judged one by one, so repeated rows get equal results.
    """
    return docs.withColumn("_found", _collapse(F.col(text))).withColumns(
        {"runs": F.col("_found.runs"), text: F.col("_found.text")}).drop("_found")


def _lines(runs: Column) -> Column:
    return F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")


def report_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Number of periodic runs and the longest one of every document, with digests of all runs and of the rest."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("frequency"))))
    found = collapse_runs(docs.select(doc_id, F.col(text).alias("text"))).withColumn("longest", longest)
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return found.select(
        doc_id, F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.frequency")).alias("period"),
        F.expr("1000 * longest.length div -longest.frequency").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(_lines(F.col("runs")), F.lit("\n"))).otherwise(""), 256)
        .alias("runs_sha256"),
        F.sha2(kept, 256).alias("collapsed_sha256"))
