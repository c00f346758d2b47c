"""Brown class-based bigram language model: how likely a text is, by classes of words.

Every word belongs to a class. A class follows another with a learned probability, and a class emits
its words by their counts. Words find their classes by exchange: a word goes to the class that raises the
likelihood of the corpus most. The most frequent words, which stand beside nearly all others, are exchanged
in several rounds, while the rest stand in the class of their last letter. Then every other word of the
corpus is placed by what stands beside it. The class model is mixed with smoothed word counts, so unseen
words have a probability too.

Words are 64-bit hashes throughout. The texts are encoded once, in blocks of bounded size. The vocabulary
grows with the corpus and is never broadcast: each block sends its words, in a few packed parts, to the tasks
that place them, and gets back their counts and classes. A word is placed by the classes of frequent words and
endings beside it. These are a small table, so the neighbours of all words travel with them and are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.words import NOT_SPACE, Texts, find_words, hash_words, texts_of
from feedcheck.sources.sinks import materialize

#: Frequent words that are clustered first, their classes, and rounds of exchange among them.
CLUSTERED, CLASSES, ROUNDS = 6000, 200, 8
#: Classes in which the other words start, by their last byte.
ENDINGS = 16
#: Words whose classes are chosen together, and tokens whose neighbours one task gets.
PART_WORDS, PART_TOKENS = 2_000, 2_000_000
#: Share of a block's tokens that a word needs in some block to be among the frequent ones.
FREQUENT = 1e-5
#: Weight of the class model beside the word counts, and what is added to each count.
CLASS_SHARE, ADDED = 0.8, 0.1
#: Tokens in a block of texts; only a text that is longer by itself exceeds it much.
BLOCK_TOKENS = 500_000
#: Tokens that are scored together, in whole texts.
SCORED_TOKENS = 200_000

_END = np.uint64(1)
#: The class of the end of a text, and the number of classes that may stand before a word.
_END_CLASS, _ALL = CLASSES - 1, CLASSES + ENDINGS
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Frequent(NamedTuple):
    """The clustered words, sorted, and the classes of these and of the endings."""

    words: np.ndarray
    kinds: np.ndarray

    def units(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Index of a clustered word, or that of its ending."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words) + last.astype(np.int64) % ENDINGS)


class Block(NamedTuple):
    """The words of some texts and their last bytes, each token's place among them, the texts' rows and first tokens."""

    number: int
    word: np.ndarray
    last: np.ndarray
    at: np.ndarray
    docs: pa.StructArray
    firsts: np.ndarray

    def learned(self) -> np.ndarray:
        """Whether each token is in a text to learn from."""
        return np.repeat(self.docs.field("learn").to_numpy(zero_copy_only=False).astype(bool), np.diff(self.firsts))


def _pack(numbers: np.ndarray, kind: str) -> bytes:
    """Whole numbers with their first bytes together, then their second ones: most of the higher ones are equal."""
    return numbers.astype(kind).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _squeeze(data: bytes) -> bytes:
    """Compressed bytes after their number; worth it for what is kept for whole blocks."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and last byte of each word and each text's end, A-Z lower-cased, and the texts' first tokens."""
    texts = texts._replace(data=_LOWER[texts.data])
    words = find_words(texts, NOT_SPACE)
    hashes = np.insert(hash_words(texts, words), words.rows[1:], _END)
    last = np.insert(texts.data[words.ends - 1], words.rows[1:], 0)
    return hashes, last, words.rows + np.arange(len(words.rows))


def encode_texts(docs: DataFrame) -> DataFrame:
    """The rows ``doc, text`` in packed blocks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found, endings, firsts, rows, size = TaskContext.get().partitionId() << 32, [], [], [], [], 0

        def block() -> pa.RecordBatch:
            hashes, last = (np.concatenate(x) for x in (found, endings))
            word, first, at = np.unique(hashes, return_index=True, return_inverse=True)
            # Frequent words get the lowest places.
            order = np.argsort(-np.bincount(at), kind="stable")
            return pa.record_batch({
                "block": [number], "docs": pa.array([pa.concat_arrays(rows).to_pylist()], pa.list_(rows[0].type)),
                "firsts": [np.concatenate([*firsts, [size]]).astype(np.int64).tobytes()], "at": [_pack(np.argsort(order)[at], "<u4")],
                "word": [word[order].tobytes()], "last": [last[first][order].tobytes()]})

        for batch in batches:
            for texts in texts_of(batch["text"]):
                hashes, last, first = tokens(texts)
                found.append(hashes)
                endings.append(last)
                firsts.append(first[:-1] + size)
                rows.append(batch["doc"].slice(texts.first, len(first) - 1))
                size += len(hashes)
                if size >= BLOCK_TOKENS:
                    yield block()
                    number, found, endings, firsts, rows, size = number + 1, [], [], [], [], 0
        if found:
            yield block()

    return docs.select("doc", "text").mapInArrow(
        encode, "block long, docs array<struct<doc_id: long, learn: boolean>>, firsts binary, at binary, word binary, last binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(len(batch)):
            word, last, firsts = (np.frombuffer(batch[name][i].as_py(), kind) for name, kind in (
                ("word", np.uint64), ("last", np.uint8), ("firsts", np.int64)))
            yield Block(batch["block"][i].as_py(), word, last, _unpack(batch["at"][i].as_py(), "<u4"), batch["docs"][i].values, firsts)


def find_frequent(blocks: DataFrame) -> tuple[np.ndarray, int]:
    """The most frequent words, sorted, with the end of a text, and the number of all tokens.

    A word with at least ``FREQUENT`` of all tokens has this share in some block; other counts aren't shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            n = np.bincount(block.at[block.learned()], minlength=len(block.word))
            often = (n >= max(1, FREQUENT * n.sum())) & (block.word != _END)
            yield pa.record_batch({"word": np.append(block.word[often].view(np.int64), np.int64(_END)), "n": np.append(n[often], n.sum())})

    counts = materialize(blocks.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.where(F.col("word") != int(_END)).orderBy(F.desc("n"), "word").limit(CLUSTERED).toArrow()
    total = counts.where(F.col("word") == int(_END)).agg(F.sum("n")).first()[0]
    return np.append(top["word"].to_numpy().view(np.uint64), _END), int(total or 0)


def _find_sides(blocks: DataFrame, frequent: Frequent) -> DataFrame:
    """Packed ``own, other, n``: how often unit ``other`` follows ``own``, and with the number of units added, precedes it.

    All neighbours of a unit lie together, so sums over them need no shuffle.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(frequent)
    size = len(frequent.words) + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            unit = shared.value.units(block.word, block.last)[block.at]
            # Each text ends with an end, which also stands for the one before its first word.
            pair, n = np.unique((np.roll(unit, 1) * size + unit)[block.learned()], return_counts=True)
            yield pa.record_batch({"a": (pair // size).astype(np.int32), "b": (pair % size).astype(np.int32), "n": n.astype(np.int64)})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({name: [batch[name].to_numpy().tobytes()] for name in ("own", "other", "n")})

    pairs = blocks.mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    sides = pairs.selectExpr(f"inline(array(struct(a AS own, b AS other, n), struct(b + {size} AS own, a AS other, n)))")
    return sides.repartition("own").mapInArrow(pack, "own binary, other binary, n binary")


def _fit(before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word's neighbours if it were in each class, as the others are now."""
    follow = np.log((counts + ADDED) / (counts.sum(1, keepdims=True) + ADDED * len(counts)))
    lead = np.log((counts + ADDED) / (counts.sum(0, keepdims=True) + ADDED * len(counts)))
    return after @ follow.T + before @ lead


def _exchange(sides: DataFrame, classes: np.ndarray, free: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: each of the first ``free`` units may go to a better class. Also the counts of class pairs.

    Tasks sum the neighbours of each unit by class; only that table, units x classes, comes here.
    """
    shape = 2, len(classes), _ALL

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            own, other, n = (np.frombuffer(b"".join(x for batch in rows for x in batch[name].to_pylist()), kind)
                             for name, kind in (("own", np.int32), ("other", np.int32), ("n", np.int64)))
            sums = np.bincount(own.astype(np.int64) * _ALL + classes[other], n, np.prod(shape))
            place = sums.nonzero()[0]
            yield pa.record_batch({"place": place.astype(np.int32), "n": sums[place].astype(np.int64)})

    found = sides.mapInArrow(count, "place int, n long").toArrow()
    after, before = np.bincount(found["place"].to_numpy(), found["n"].to_numpy(), np.prod(shape)).reshape(shape)
    counts = np.zeros((_ALL, _ALL))
    np.add.at(counts, classes, after)
    return _fit(before, after, counts)[:free, :CLASSES].argmax(1), counts


def cluster_frequent(blocks: DataFrame, hashes: np.ndarray) -> tuple[Frequent, np.ndarray]:
    """The classes of the words ``hashes``, whose last one is the end of a text, and how often each class follows another."""
    order = np.argsort(hashes)
    rank = np.argsort(order)
    # The end of a text has a class of its own, the endings have the last ones.
    classes = np.empty(len(hashes) + ENDINGS, np.int64)
    classes[rank[:-1]] = np.arange(len(hashes) - 1) % (CLASSES - 1)
    classes[rank[-1]] = _END_CLASS
    classes[len(hashes):] = CLASSES + np.arange(ENDINGS)
    sides = materialize(_find_sides(blocks, Frequent(hashes[order], classes)))
    free = np.setdiff1d(np.arange(len(hashes)), rank[-1:])
    for turn in range(ROUNDS):
        better, _ = _exchange(sides, classes, len(hashes))
        # Half of the words move at a time: neighbours that change together would chase each other.
        moving = free[(free + turn) % 2 == 0]
        classes[moving] = np.minimum(better[moving], CLASSES - 2)
    return Frequent(hashes[order], classes), _exchange(sides, classes, len(hashes))[1]


def _parts_of(word: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of a block's words by part, and the part of each in this order."""
    part = word.view(np.int64) % parts
    order = np.argsort(part, kind="stable")
    return order, part[order]


def _look_beside(blocks: DataFrame, frequent: Frequent, parts: int) -> DataFrame:
    """The words of each block that belong to each of ``parts``, packed, with a byte for the class of each neighbour.

    Frequent words have their classes already, so only their number is told.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(frequent)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            order, part = _parts_of(block.word, parts)
            word, last, at, learned = block.word[order], block.last[order], np.argsort(order)[block.at], block.learned()
            unit, n = shared.value.units(word, last), np.bincount(at[learned], minlength=len(word))
            rare, kind = unit >= len(shared.value.words), shared.value.kinds[unit].astype(np.uint8)[at]
            token = np.flatnonzero(learned & rare[at])
            token = token[np.argsort(at[token], kind="stable")]
            filled, first = np.unique(part, return_index=True)
            bounds = np.append(first, len(word))
            beside = np.append(0, np.cumsum(np.where(rare, n, 0)))[bounds]
            cut = lambda x, ends, pack=np.ndarray.tobytes: pa.array([pack(x[i:j]) for i, j in zip(ends, ends[1:])], pa.binary())
            yield pa.record_batch({
                "part": filled, "block": np.full(len(filled), block.number), "word": cut(word, bounds), "last": cut(last, bounds),
                "n": cut(n, bounds, lambda x: _pack(x, "<u4")), "before": cut(np.roll(kind, 1)[token], beside),
                "after": cut(np.roll(kind, -1)[token], beside)})

    return blocks.mapInArrow(look, "part long, block long, word binary, last binary, n binary, before binary, after binary")


def place_words(blocks: DataFrame, frequent: Frequent, counts: np.ndarray, parts: int) -> DataFrame:
    """``block, part, n, class``, packed: count and class of the words of each block that belong to each part.

    ``counts`` tells how often each class follows another. One row of each part also has ``placed``: how many
    different words with each ending are in each class. Words with count 0 have no class yet.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((frequent, counts))

    def place(rows: pa.Table) -> pa.Table:
        frequent, counts = shared.value
        words, last, before, after = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (
            ("word", np.uint64), ("last", np.uint8), ("before", np.uint8), ("after", np.uint8)))
        n = np.concatenate([_unpack(x, "<u4") for x in rows["n"].to_pylist()])
        word, first, at = np.unique(words, return_index=True, return_inverse=True)
        at = at.astype(np.int32)
        unit, ending = frequent.units(word, last[first]), last[first] % ENDINGS
        kind, rare, total = frequent.kinds[unit], unit >= len(frequent.words), np.bincount(at, n, len(word)).astype(np.int64)
        of = np.repeat(at, np.where(rare[at], n, 0))
        order = np.argsort(of, kind="stable")
        of, sides = of[order], (before[order], after[order])
        del order, before, after
        for low in range(0, len(word), PART_WORDS):
            high = min(low + PART_WORDS, len(word))
            own = slice(*np.searchsorted(of, np.array([low, high], of.dtype)))
            tables = (np.bincount((of[own] - low) * _ALL + side[own], minlength=(high - low) * _ALL).reshape(-1, _ALL) for side in sides)
            better = _fit(*tables, counts)[:, :_END_CLASS].argmax(1)
            kind[low:high] = np.where(rare[low:high], better, kind[low:high])
        placed = np.bincount((ending.astype(np.int64) * CLASSES + kind)[total > 0], minlength=ENDINGS * CLASSES)
        told = [{"place": int(i), "words": int(placed[i])} for i in placed.nonzero()[0]]
        ends = np.append(0, np.cumsum([len(x) // 8 for x in rows["word"].to_pylist()]))
        cut = lambda x, kind: pa.array([_pack(x[at[i:j]], kind) for i, j in zip(ends, ends[1:])], pa.binary())
        return pa.table({"block": rows["block"], "part": rows["part"], "n": cut(total, "<i8"), "class": cut(kind, "u1"),
                         "placed": pa.array([told] + [None] * (len(rows) - 1), pa.list_(pa.struct({"place": pa.int32(), "words": pa.int64()})))})

    return _look_beside(blocks, frequent, parts).groupBy("part").applyInArrow(
        place, "block long, part long, n binary, class binary, placed array<struct<place: int, words: long>>")


def _classes_of_endings(placed: DataFrame) -> tuple[np.ndarray, int]:
    """The class that has most of the words with each ending, and the number of all words."""
    rows = placed.selectExpr("inline(placed)").groupBy("place").agg(F.sum("words").alias("words")).toArrow()
    table = np.bincount(rows["place"].to_numpy(), rows["words"].to_numpy(), ENDINGS * CLASSES).reshape(ENDINGS, CLASSES)
    own = table[:, :_END_CLASS]
    return np.where(own.any(1), _END_CLASS - 1 - own[:, ::-1].argmax(1), 0), int(table.sum())


def _with_classes(blocks: DataFrame, placed: DataFrame, endings: np.ndarray, parts: int) -> DataFrame:
    """``blocks`` with the count and class of each of their words instead of its hash.

    An unseen word counts as one of the class that has most of the words with its ending.
    """

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts and classes come by part in the order of the words, so the hashes needn't travel.
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            word, last = (np.frombuffer(row[name][0].as_py(), kind) for name, kind in (("word", np.uint64), ("last", np.uint8)))
            yield pa.record_batch({
                "block": row["block"], "docs": row["docs"], "firsts": row["firsts"], "at": [_squeeze(row["at"][0].as_py())],
                "part": [_squeeze(_pack(word.view(np.int64) % parts, "<u4"))],
                "ending": [_squeeze(_pack(np.where(word == _END, ENDINGS, last % ENDINGS), "u1"))]})

    def attach(own: pa.Table, placed: pa.Table) -> pa.Table:
        part, ending = (_unpack(_expand(own[name][0].as_py()), kind) for name, kind in (("part", "<u4"), ("ending", "u1")))
        n, kind, order = np.zeros(len(part), np.int64), np.zeros(len(part), np.uint8), np.argsort(part, kind="stable")
        placed = placed.sort_by("part")
        n[order] = np.concatenate([_unpack(x, "<i8") for x in placed["n"].to_pylist()])
        kind[order] = np.frombuffer(b"".join(placed["class"].to_pylist()), np.uint8)
        kind = np.where((n == 0) & (ending < ENDINGS), endings[ending % ENDINGS], kind)
        return own.select(["docs", "firsts", "at"]).append_column("n", [[_squeeze(_pack(n, "<i8"))]]).append_column(
            "class", [[_squeeze(_pack(kind, "u1"))]])

    docs = "docs array<struct<doc_id: long, learn: boolean>>, firsts binary, at binary"
    trimmed = blocks.mapInArrow(trim, f"block long, {docs}, part binary, ending binary")
    return trimmed.groupBy("block").cogroup(placed.select("block", "part", "n", "class").groupBy("block")).applyInArrow(
        attach, f"{docs}, n binary, class binary")


def _tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, their first tokens, and the count, the class and the class before of each token, some texts at a time."""
    for batch in batches:
        for i in range(len(batch)):
            firsts = np.frombuffer(batch["firsts"][i].as_py(), np.int64)
            n, kind, at = (_unpack(_expand(batch[c][i].as_py()), t) for c, t in (("n", "<i8"), ("class", "u1"), ("at", "<u4")))
            docs, low = batch["docs"][i].values, 0
            while low < len(docs):
                high = max(low + 1, int(np.searchsorted(firsts, firsts[low] + SCORED_TOKENS, "right")) - 1)
                own = at[firsts[low]:firsts[high]]
                yield (docs.slice(low, high - low), firsts[low:high + 1] - firsts[low], n[own], kind[own].astype(np.int64),
                       np.roll(kind[own], 1).astype(np.int64))
                low = high


def _count_classes(blocks: DataFrame) -> np.ndarray:
    """How often each class follows another in the documents to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for docs, firsts, _, kind, before in _tokens_of(batches):
            learn = np.repeat(docs.field("learn").to_numpy(zero_copy_only=False).astype(bool), np.diff(firsts))
            total += np.bincount((before * CLASSES + kind)[learn], minlength=len(total))
        pair = total.nonzero()[0]
        yield pa.record_batch({"pair": pair, "n": total[pair]})

    rows = blocks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES * CLASSES)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each row of ``docs``.

    Tokens are words, A-Z lower-cased and separated by ASCII white space, and the end of the text.
    ``base_score`` and ``score`` are log10 probabilities by smoothed word counts and by the class model, both
    from the rows for which ``learn`` is true. Null counts as empty text, which is one token. Without rows to
    learn from, nothing is known and the scores are those of a single unknown word's share. ``doc_id`` is a
    whole number; repeated rows each get their scores.
    """
    doc = F.struct(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"))
    docs = docs.select(doc.alias("doc"), F.col(text).alias("text"))
    blocks = materialize(encode_texts(docs))
    hashes, total = find_frequent(blocks)
    parts = total // PART_TOKENS + 1
    placed = materialize(place_words(blocks, *cluster_frequent(blocks, hashes), parts))
    endings, size = _classes_of_endings(placed)
    blocks = materialize(_with_classes(blocks, placed, endings, parts))
    shared = docs.sparkSession.sparkContext.broadcast(_count_classes(blocks))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follows = shared.value
        totals, follow = follows.sum(0), (follows + ADDED) / (follows.sum(1, keepdims=True) + ADDED * CLASSES)
        for docs, firsts, n, kind, before in _tokens_of(batches):
            base = (n + ADDED) / (total + ADDED * (size + 1))
            # Only the classes of endings have words that training lacks, at most as many as there are words.
            emits = np.where(np.isin(kind, endings), (n + ADDED) / (totals[kind] + ADDED * (size + 1)), n / np.maximum(totals[kind], 1))
            mixed = CLASS_SHARE * follow[before, kind] * emits + (1 - CLASS_SHARE) * base
            add = lambda x: np.add.reduceat(x, firsts[:-1])
            yield pa.record_batch({"doc_id": docs.field("doc_id"), "n_tokens": np.diff(firsts), "n_known": add((n > 0).astype(np.int64)),
                                   "base_score": add(np.log10(base)), "score": add(np.log10(mixed))})

    return blocks.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(total).cast("long"))
