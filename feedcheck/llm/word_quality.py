"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-proximal updates.

A text's features are its words, pairs of neighbours and the same for the words' shapes (capitals,
digits and closing marks, and whether a word repeats the one before), hashed to a fixed number of
weights. Labelled documents are dealt over shards that each run the sequential updates; the shards'
weights are averaged. The weights have a fixed size, so every executor gets them for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.words import NOT_SPACE, Texts, find_words, hash_words, mix, texts_of

#: Weights of the model; features beyond that share one by chance.
WEIGHTS = 2**18
#: Labelled documents to train on at most, those with the smallest hash of their id.
TRAIN_DOCS = 20_000
#: Shards that train side by side, and how often each goes over its documents.
SHARDS, PASSES = 4, 5
#: FTRL-proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.005, 0.01

#: What a character says about a word's shape: capitals, small letters and digits are one sign each.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[0x41:0x5B], _SHAPE[0x61:0x7B], _SHAPE[0x80:], _SHAPE[0x30:0x3A] = 1, 2, 2, 3


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts: weight indices of the features, their values and where each text's begin.

    Values are the square roots of counts, scaled so that every text has length 1.
    """
    words = find_words(texts, NOT_SPACE)
    n = len(texts.offsets) - 1
    row = np.repeat(np.arange(n), np.diff(words.rows))
    hashes = hash_words(texts, words)
    sign = _SHAPE[texts.data]
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])) if len(row) else np.zeros(0, bool)
    long_ = (words.ends - words.starts > 2).astype(np.uint64)
    shape = (((sign[words.starts] << np.uint64(8) | sign[np.maximum(words.ends - 2, words.starts)]) << np.uint64(8)
              | sign[words.ends - 1]) << np.uint64(2)) | long_ << np.uint64(1) | again.astype(np.uint64)
    shape = mix(shape + np.uint64(1))
    pair = np.flatnonzero(row[1:] == row[:-1])
    grams = [(hashes, row), (shape, row)] + [(mix(x[pair] * np.uint64(3) + x[pair + 1]), row[pair]) for x in (hashes, shape)]
    key = np.concatenate([r.astype(np.uint64) * np.uint64(WEIGHTS) + mix(g + np.uint64(i)) % np.uint64(WEIGHTS)
                          for i, (g, r) in enumerate(grams)])
    key, counts = np.unique(key, return_counts=True)
    at, row = (key % np.uint64(WEIGHTS)).astype(np.int64), (key // np.uint64(WEIGHTS)).astype(np.int64)
    value = np.sqrt(counts)
    value /= np.sqrt(np.bincount(row, value**2, n))[row]
    return at, value, np.searchsorted(row, np.arange(n + 1))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over one shard; gives its nonzero weights, the intercept last."""
    docs = []
    for batch in batches:
        for texts in texts_of(batch["text"]):
            at, value, ends = features(texts)
            label = batch["label"].to_numpy()[texts.first : texts.first + len(ends) - 1]
            docs += [(np.append(at[a:b], WEIGHTS), np.append(value[a:b], 1.0), y)
                     for a, b, y in zip(ends, ends[1:], label)]
    if not docs:
        return
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(z[at]) > L1, w, 0.0)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(docs)):
            at, value, y = docs[i]
            w = weights(at)
            g = (1 / (1 + np.exp(-w @ value)) - y) * value
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(slice(None))
    at = np.flatnonzero(w)
    yield pa.record_batch({"at": np.append(at, -1), "weight": np.append(w[at], 1.0)})


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  label: str = "quality") -> np.ndarray:
    """``WEIGHTS`` + 1 weights fitted to the documents whose id has a label of 0 or 1.

    At most ``TRAIN_DOCS`` labelled ids are used. An id with two different labels, a null id and a
    null label are left out. Without labelled documents all weights are 0, which scores 0.5.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.min(label).alias("label"), F.max(label).alias("_other"))
              .where("label = _other").orderBy(F.xxhash64("_id"), "_id").limit(TRAIN_DOCS).select("_id", "label"))
    # At most TRAIN_DOCS pairs of numbers.
    rows = docs.join(F.broadcast(chosen), docs[doc_id] == F.col("_id")).select(
        "_id", F.col("label").cast("double").alias("label"), F.coalesce(text, F.lit("")).alias("text"))
    found = (rows.repartition(SHARDS, F.xxhash64("_id")).sortWithinPartitions("_id", "text")
             .mapInArrow(_train, "at long, weight double").groupBy("at").agg(F.sum("weight").alias("weight")))
    model = np.zeros(WEIGHTS + 1)
    # One row for each weight at most; row -1 counts the shards.
    sums = found.toArrow()
    at, weight = sums["at"].to_numpy(), sums["weight"].to_numpy()
    if len(at):
        model[at[at >= 0]] = weight[at >= 0] / weight[at < 0][0]
    return model


def score_quality(docs: DataFrame, model: np.ndarray, text: str = "text") -> Column:
    """Probability that a text is of good quality, from 0 to 1; null counts as empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        w, out = shared.value, []
        for texts in texts_of(column):
            at, value, ends = features(texts)
            sums = np.append(0.0, np.cumsum(w[at] * value))
            out.append(1 / (1 + np.exp(-(sums[ends[1:]] - sums[ends[:-1]] + w[-1]))))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return score(text)
