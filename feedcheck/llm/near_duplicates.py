"""Groups of nearly equal documents by weighted Jaccard similarity of their five-word phrases.

A document is a bag of phrases. BagMinHash samples it: each phrase and weight level has a Poisson
process of points in time, the same in every document, and each of ``COMPONENTS`` slots keeps its
earliest point; two bags agree in a slot with the probability of their weighted Jaccard similarity.
Documents that agree in a whole band of slots (a bucket) are compared by their true bags. Equal
documents are one node from the start. Each member of a bucket first meets its leader, the member with
the most company in all of its buckets: the text that the others were copied from, as a rule. That
connects a large group of copies with one comparison for each of its members. What a bucket holds
besides its largest group is then compared with all of its members, in blocks of bounded size that
return no more links than it takes to connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedcheck.llm.words import Hasher, find_words, hash_words, mix, phrase_starts, texts_of
from feedcheck.sources.sinks import materialize

#: Words in a phrase, and the similarity from which documents are near-duplicates.
PHRASE_WORDS, SIMILARITY = 5, 0.8
#: Slots of a signature. With 20 bands of 5, pairs of similarity 0.8 are missed 4 times in 10,000.
BANDS, BAND_SLOTS = 20, 5
COMPONENTS = BANDS * BAND_SLOTS
#: Bytes of text in a part of a bucket; two parts are compared in one piece. A short text counts as ``LEAST_BYTES``.
PART_BYTES, LEAST_BYTES = 500_000, 1_000
#: Numbers in a piece of the matrix of texts and phrases.
MATRIX_SIZE = 4_000_000

#: Letters and digits, case ignored: what is left of a text when its layout and punctuation change.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_SIGNATURES = "doc_id long, row_key long, content long, bands array<long>"


def _phrases(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every phrase, and a hash of each row's words. Shorter rows are one phrase."""
    texts = texts._replace(data=_LOWER[texts.data])
    words = find_words(texts, _WORD)
    phrase = Hasher(hash_words(texts, words))
    begin, row = phrase_starts(words.rows, PHRASE_WORDS)
    sizes = np.diff(words.rows)
    short = np.flatnonzero((sizes > 0) & (sizes < PHRASE_WORDS))
    hashes = np.append(phrase(begin, begin + PHRASE_WORDS), phrase(words.rows[short], words.rows[short + 1]))
    return hashes, np.append(row, short), phrase(words.rows[:-1], words.rows[1:])


def _weigh(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different phrases of each row, with their row and how often they occur."""
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])))
    return hashes[first], row[first], np.diff(np.append(first, len(hashes)))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _levels(hashes: np.ndarray, row: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """A process for each phrase and weight level: seed, row, weight, occurrences below the level and in it."""
    parts, below, size, level = [], 0, 1, 0
    while len(hashes):
        parts.append([mix(hashes + np.uint64(level)), row, weight, np.full(len(row), below), np.full(len(row), size)])
        below, size, level = below + size, max(1, below + size), level + 1
        more = weight > below
        hashes, row, weight = hashes[more], row[more], weight[more]
    return [np.concatenate(x) for x in zip(*parts)]


def _earliest(processes: list[np.ndarray], until: np.ndarray) -> np.ndarray:
    """Earliest point in each slot of each row, of the points before the row's time ``until``."""
    slots = np.full(len(until) * COMPONENTS, np.inf)
    state, row, weight, below, size = processes
    time = np.zeros(len(row))
    while len(row):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(state)) / size
        on = time <= until[row]
        state, row, weight, below, size, time = (x[on] for x in (state, row, weight, below, size, time))
        slot = (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(COMPONENTS)).astype(np.int64)
        occurrence = below + (_uniform(mix(state ^ np.uint64(0x14057B7EF767814F))) * size).astype(np.int64)
        has = occurrence < weight
        np.minimum.at(slots, row[has] * COMPONENTS + slot[has], time[has])
    return slots.reshape(-1, COMPONENTS)


def sign(hashes: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
    """BagMinHash signatures of bags of phrases: ``n_rows`` x ``COMPONENTS`` times, infinite for empty bags.

    Weight level 0 is the first occurrence of a phrase, the next levels are occurrence 2, 3 to 4, 5
    to 8 and so on. A level's process has points at a rate of one for each of its occurrences, and
    each point falls on one of them; a document takes the points on occurrences that it has. Points
    are made up to a time by which all slots are probably taken; rows with an empty slot try longer.
    """
    slots = np.full((n_rows, COMPONENTS), np.inf)
    if not len(hashes):
        return slots
    hashes, row, weight = _weigh(hashes, row)
    total = np.bincount(row, weight, n_rows)
    until = COMPONENTS * (np.log(COMPONENTS) + 3) / np.maximum(total, 1)
    processes = _levels(hashes, row, weight)
    open_ = total > 0
    while open_.any():
        own = open_[processes[1]]
        found = _earliest([x[own] for x in processes], until)
        slots[open_] = found[open_]
        open_ &= np.isinf(slots).any(axis=1)
        until *= 2
    return slots


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in texts_of(batch["text"]):
            n = len(texts.offsets) - 1
            hashes, row, content = _phrases(texts)
            filled = np.bincount(row, minlength=n) > 0
            slots = sign(hashes, row, n)[filled].reshape(-1, BANDS, BAND_SLOTS).view(np.uint64)
            bands = np.zeros(slots.shape[:2], np.uint64)
            for i in range(BAND_SLOTS):
                bands = mix(bands + slots[:, :, i])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            ends = np.append(0, np.cumsum(filled * BANDS))
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(texts.first, n), "row_key": batch["row_key"].slice(texts.first, n),
                "content": pa.array(content.view(np.int64), mask=~filled),
                "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))})


@F.arrow_udf(DoubleType())
def bag_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the phrases of two texts, 0 if neither has a word."""
    out = []
    for i in range(0, len(a), 200):
        n = len(a[i : i + 200])
        (left, right) = (_weigh(*_phrases(next(texts_of(x.slice(i, 200), 2**62)))[:2]) for x in (a, b))
        keys = [mix(h ^ mix(row.astype(np.uint64))) for h, row, _ in (left, right)]
        _, at, to = np.intersect1d(*keys, assume_unique=True, return_indices=True)
        both = np.bincount(left[1][at], np.minimum(left[2][at], right[2][to]), n)
        total = np.bincount(left[1], left[2], n) + np.bincount(right[1], right[2], n) - both
        out.append(both / np.maximum(total, 1))
    return pa.array(np.concatenate(out) if out else [], pa.float64())


def connect(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components: ``node, label`` for each of ``nodes``, the label being the least node.

    Each round gives a node the least label among its neighbours and itself, then the label of that
    label, which halves long chains. Rounds end when no label changes.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        least = labels.join(near, labels.node == near.a, "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("near", "label")).alias("label"))
        parents = labels.join(near, labels.node == near.a, "left").select(
            F.col("node").alias("label"), F.least("label", F.coalesce("near", "label")).alias("further"))
        new = materialize(least.join(parents, "label").select("node", "old", F.col("further").alias("label")))
        labels = new.select("node", "label")
        if new.where("old != label").isEmpty():
            return labels


def _common(hashes: np.ndarray, row: np.ndarray, n_rows: int, of: np.ndarray) -> np.ndarray:
    """How many phrases each of the rows ``of`` shares with every row, repeated ones as often as both have them."""
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])))
    occurrence = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    _, phrase, count = np.unique(mix(hashes + mix(occurrence.astype(np.uint64))), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[phrase] > 1
    phrase, row = number[phrase[shared]], row[shared]
    order = np.argsort(phrase, kind="stable")
    phrase, row = phrase[order], row[order]
    out = np.zeros((len(of), n_rows), np.float32)
    width = max(1, MATRIX_SIZE // n_rows)
    for begin in range(0, int(phrase[-1]) + 1 if len(phrase) else 0, width):
        own = slice(*np.searchsorted(phrase, [begin, begin + width]))
        has = np.zeros((n_rows, min(width, int(phrase[-1]) + 1 - begin)), np.float32)
        has[row[own], phrase[own] - begin] = 1
        out += has[of] @ has.T
    return out


def _connecting_links(block: pa.Table) -> pa.Table:
    """Links of similarity ``SIMILARITY`` that connect the labels of a block, from its ``open`` rows to all."""
    node = block["node"].to_numpy()
    _, label = np.unique(block["label"].to_numpy(), return_inverse=True)
    of = np.flatnonzero(block["open"].to_numpy())
    hashes, row, _ = _phrases(next(texts_of(block["text"], 2**62)))
    total = np.bincount(row, minlength=len(node))
    both = _common(hashes, row, len(node), of)
    a, b, group = [], [], np.arange(len(node))
    for i, shared in zip(of, both.astype(np.float64)):
        near = np.flatnonzero(shared / np.maximum(total[i] + total - shared, 1) >= SIMILARITY)
        groups, at = np.unique(group[label[near]], return_index=True)
        new = groups != group[label[i]]
        if new.any():
            a.append(np.full(new.sum(), node[i]))
            b.append(node[near[at[new]]])
            group[np.isin(group, groups[new])] = group[label[i]]
    return pa.table({"a": np.concatenate([node[:0], *a]), "b": np.concatenate([node[:0], *b])})


def _link_rest(followers: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between members of a bucket that have different labels so far.

    A bucket is dealt into parts by its bytes, and every two parts meet in one block. Only rows outside
    the bucket's most frequent label are compared, with all rows of the block.
    """
    rows = materialize(followers.join(labels, "node").join(texts.select("node", "size"), "node"))
    mixed = (rows.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
             .groupBy("bucket").agg(F.count("*").alias("labels"), F.max(F.struct("n", "label")).alias("main"),
                                    F.ceil(F.sum("size") / PART_BYTES).cast("int").alias("parts"))
             .where("labels > 1"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    blocks = (rows.join(mixed, "bucket")
              .select("bucket", "node", "label", (F.col("label") != F.col("main.label")).alias("open"),
                      part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .join(texts.select("node", "text"), "node"))
    return (blocks.groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
            .applyInArrow(_connecting_links, "a long, b long"))


def row_key_of(text: str = "text", doc_id: str = "doc_id") -> Column:
    """Key of a row: equal for rows equal in id and text."""
    return F.xxhash64(doc_id, text)


def group_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, row_key, group_id, first`` for each row of ``docs``.

    Documents have the same ``group_id``, the smallest id of the group, if a chain of pairs with a
    similarity of at least ``SIMILARITY`` connects them. ``first`` marks the row with that id (rows
    equal in id and text are marked together; they share their ``row_key``, see ``row_key_of``).
    Case, punctuation and layout don't count. A text without words, null included, is a group of its
    own. Documents without an id come last in their group.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_key_of(text, doc_id).alias("row_key"),
                       F.col(text).alias("text"))
    signed = materialize(rows.mapInArrow(_signatures, _SIGNATURES))
    nodes = materialize(signed.where("content is not null").groupBy("content").agg(F.min("row_key").alias("node")))
    bands = (signed.join(nodes.select(F.col("node").alias("row_key")), "row_key")
             .select(F.col("row_key").alias("node"), F.explode("bands").alias("bucket")).distinct())
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(bands.join(shared, "bucket"))
    linked = materialize(shared.groupBy("node").agg(F.sum("n").alias("company")))
    texts = materialize(rows.select(F.col("row_key").alias("node"), "text").join(linked.select("node"), "node")
                        .dropDuplicates(["node"])
                        .withColumn("size", F.greatest(F.octet_length("text"), F.lit(LEAST_BYTES)).cast("long")))
    members = shared.join(linked, "node")
    leaders = members.groupBy("bucket").agg(F.min(F.struct(-F.col("company"), "node")).alias("first"))
    followers = materialize(shared.join(leaders.select("bucket", F.col("first.node").alias("leader")), "bucket")
                            .where("node != leader").select("bucket", "node", "leader"))
    pairs = followers.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = materialize(
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", bag_similarity("text_a", "text_b").alias("similarity"))
    ).where(F.col("similarity") >= SIMILARITY).select("a", "b")
    labels = connect(linked, links)
    rest = materialize(_link_rest(followers, labels, texts))
    if not rest.isEmpty():
        labels = connect(linked, links.union(rest))
    grouped = materialize(
        signed.drop("bands").join(nodes, "content", "left").join(labels, "node", "left")
        .select("doc_id", "row_key", F.coalesce("label", "node", "row_key").alias("group")))
    firsts = grouped.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least"))
    return grouped.join(firsts, "group").select(
        "doc_id", "row_key", F.col("least.doc_id").alias("group_id"),
        (F.col("row_key") == F.col("least.row_key")).alias("first"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of ``group_near_duplicates``: that with the smallest id."""
    firsts = materialize(group_near_duplicates(docs, text, doc_id).where("first").select(
        F.col("row_key").alias("_row_key")).distinct())
    return (docs.withColumn("_row_key", row_key_of(text, doc_id)).join(firsts, "_row_key")
            .dropDuplicates(["_row_key"]).drop("_row_key"))
