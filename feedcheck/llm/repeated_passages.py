"""Removal of long passages that an earlier document, or the same one earlier, already has.

The phrases of ``min_words`` words are the edges of a De Bruijn graph over the whole corpus. As in
assembly of long sequences, neighbouring edges of a document that share their least five-word phrase
(their anchor) travel as one compacted path, so one shuffle by anchor brings all copies of an edge
together. There the source coordinates, document and word, tell the first occurrence from the
repeats; repeated edges that follow each other are joined to spans, and the spans join the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from feedcheck.llm.words import (
    NOT_SPACE, Hasher, find_words, hash_words, mix, phrase_starts, ranges, texts_of,
)

#: Words in a passage that may occur once.
MIN_WORDS = 20
#: Words in an anchor. Every passage has ``MIN_WORDS - ANCHOR_WORDS + 1`` phrases of this size.
ANCHOR_WORDS = 5
#: Bytes of an edge's hash that travel with its path. Only edges with the same anchor are compared.
SENT = 6

_LAST = 2**63 - 1
_PATHS = "anchor long, doc long, version int, start int, n int, edges binary"
_SPANS = "doc long, version int, start int, stop int"


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Least of each ``size`` neighbours, by doubling."""
    width = 1
    while width < size:
        step = min(width, size - width)
        x = np.minimum(x[:-step], x[step:])
        width += step
    return x


def _runs(row: np.ndarray, place: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring places in a row begin, ``same`` being equal within a run."""
    breaks = (np.diff(row) != 0) | (np.diff(place) != 1)
    for x in same:
        breaks |= x[1:] != x[:-1]
    return np.flatnonzero(np.append(True, breaks)) if len(row) else np.zeros(0, np.int64)


def _seen_before(edges: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of edges in order of their coordinates: which start earlier too, and the indices of the first ones."""
    _, first, same = np.unique(edges, return_index=True, return_inverse=True)
    first_of = first[same]
    return (doc[first_of] != doc) | (place[first_of] != place), first


def _paths(min_words: int):
    """Compacted paths of each batch of documents; repeats within the batch are decided at once."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch["doc"].to_numpy(), kind="stable")))
            docs, versions = batch["doc"].to_numpy(), batch["version"].to_numpy()
            for texts in texts_of(batch["text"]):
                words = find_words(texts, NOT_SPACE)
                begin, row = phrase_starts(words.rows, min_words)
                if not len(begin):
                    continue
                phrase = Hasher(hash_words(texts, words))
                edges = phrase(begin, begin + min_words)
                small = np.arange(len(words.starts) - ANCHOR_WORDS + 1)
                anchor = _sliding_min(phrase(small, small + ANCHOR_WORDS), min_words - ANCHOR_WORDS + 1)[begin]
                place = begin - words.rows[row]
                doc, version = docs[texts.first + row], versions[texts.first + row]
                repeat, _ = _seen_before(edges, doc, place)
                for known in (False, True):
                    own = np.flatnonzero(repeat == known)
                    runs = _runs(row[own], place[own], *[] if known else [anchor[own]])
                    at, sizes = own[runs], np.diff(np.append(runs, len(own)))
                    # A decided span needs no anchor: any even spread will do.
                    key = mix(doc[at].astype(np.uint64) + place[at].astype(np.uint64)) if known else anchor[at]
                    data = pa.nulls(len(at), pa.binary()) if known else pa.Array.from_buffers(
                        pa.binary(), len(at), [None, pa.py_buffer(np.append(runs, len(own)).astype(np.int32) * SENT),
                                               pa.py_buffer(edges[own].view(np.uint8).reshape(-1, 8)[:, :SENT].copy())])
                    yield pa.record_batch({
                        "anchor": key.view(np.int64), "doc": doc[at], "version": version[at],
                        "start": place[at].astype(np.int32), "n": sizes.astype(np.int32), "edges": data})

    return paths


def _repeats(min_words: int):
    """Spans of repeated edges, from paths sorted by anchor and coordinates."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            doc, start, n = (batch[x].to_numpy().astype(np.int64) for x in ("doc", "start", "n"))
            version, anchor = batch["version"].to_numpy(), batch["anchor"].to_numpy()
            decided = batch["edges"].is_null().to_numpy(zero_copy_only=False)
            row = np.repeat(np.flatnonzero(~decided), n[~decided])
            edges = np.zeros((len(row), 8), np.uint8)
            edges[:, :SENT] = np.frombuffer(b"".join(batch["edges"].drop_null().to_pylist()), np.uint8).reshape(-1, SENT)
            edges = edges.reshape(-1).view(np.uint64) ^ mix(anchor.view(np.uint64))[row]
            place = ranges(start[~decided], n[~decided])
            before = len(held[0])
            together = [np.concatenate(x) for x in zip(held, (edges, doc[row], place))]
            repeat, first = _seen_before(*together)
            own = np.flatnonzero(repeat[before:])
            runs = _runs(row[own], place[own])
            at, sizes = own[runs], np.diff(np.append(runs, len(own)))
            rows = np.append(row[at], np.flatnonzero(decided))
            begin = np.append(place[at], start[decided])
            yield pa.record_batch({
                "doc": doc[rows], "version": version[rows], "start": begin.astype(np.int32),
                "stop": (begin + np.append(sizes, n[decided]) + min_words - 1).astype(np.int32)})
            if len(anchor):
                # The next batch may go on with the last anchor; its edges so far are all it needs.
                same = np.append(np.full(before, anchor[0] == anchor[-1]), anchor[row] == anchor[-1])
                held = [x[np.sort(first[same[first]])] for x in together]

    return repeats


def _coordinates(docs: DataFrame, text: str, doc_id: str) -> dict[str, Column]:
    return {"doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)), "version": F.hash(text)}


def find_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """Word ranges of ``docs`` (``doc, version, start, stop``) that repeat an earlier passage.

    ``version`` is the hash of a document's text, to tell rows with the same id apart.
    """
    rows = docs.select(*(x.alias(k) for k, x in _coordinates(docs, text, doc_id).items()),
                       F.col(text).alias("text")).where("text is not null")
    paths = rows.mapInArrow(_paths(min_words), _PATHS)
    return (paths.repartition("anchor").sortWithinPartitions("anchor", "doc", "start")
            .mapInArrow(_repeats(min_words), _SPANS))


@F.arrow_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("text", StringType()))
def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Texts without the words of their spans and the white space after these."""
    for column, spans in batches:
        out, n_words, n_removed = [], [], []
        for texts in texts_of(column):
            words = find_words(texts, NOT_SPACE)
            n_words += np.diff(words.rows).tolist()
            for i, own in enumerate(spans.slice(texts.first, len(texts.offsets) - 1).to_pylist()):
                a, b = texts.offsets[i : i + 2]
                if not own:
                    out.append(texts.data[a:b].tobytes())
                    n_removed.append(0)
                    continue
                first, last = words.rows[i : i + 2]
                removed = np.zeros(last - first + 1, np.int64)
                np.add.at(removed, [x["start"] for x in own], 1)
                np.add.at(removed, [x["stop"] for x in own], -1)
                removed = np.cumsum(removed[:-1]) > 0
                n_removed.append(int(removed.sum()))
                edges = np.flatnonzero(np.diff(removed, prepend=True, append=True))
                starts = np.append(words.starts[first:last], b)
                out.append(b"".join(texts.data[starts[x] : starts[y]].tobytes()
                                    for x, y in zip(edges[::2], edges[1::2])))
        yield pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(out, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and the longs ``n_words`` and ``n_removed``.

    A word goes if it lies in ``min_words`` consecutive words that also start earlier: in a document
    of smaller id, or further ahead in the same one. Passages are judged on the texts as given. Words
    are separated by ASCII white space, which is kept between the words that stay. Null text has no
    words and becomes empty. Documents without an id come last. Rows with the same id are versions of
    one document: what starts at the same word in two of them is kept in both. Columns named
    ``n_words`` or ``n_removed`` are replaced.
    """
    keys = _coordinates(docs, text, doc_id)
    spans = (find_repeats(docs, text, doc_id, min_words).groupBy("doc", "version")
             .agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
             .withColumnsRenamed({"doc": "_doc", "version": "_version"}))
    cut = (docs.withColumns({f"_{k}": x for k, x in keys.items()})
           .join(spans, ["_doc", "_version"], "left").withColumn("_cut", _cut(text, "_spans")))
    return cut.withColumns({"n_words": F.col("_cut.n_words"), "n_removed": F.col("_cut.n_removed"),
                            text: F.col("_cut.text")}).drop("_doc", "_version", "_spans", "_cut")
