"""Language of each word and text by a linear-chain conditional random field.

A word is described by itself (a learned lexicon), its first and last letters and its letter n-grams,
all hashed to a table with a weight for each language. Learned transitions tie neighbouring words
together, so a foreign word stays one while a foreign sentence changes the language. Forward-backward
gives each word its probabilities; a text's language is the one with the largest mean.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.words import Hasher, Texts, find_words, mix, texts_of

#: Rows of the table of weights; a feature's row is its hash.
FEATURES = 2**18
#: Documents of each language to learn from at most, those with the smallest hash, and words of each, from all its parts.
TRAIN_DOCS, TRAIN_WORDS = 300, 400
#: Words in a chain. Longer texts are several chains, whose words count alike.
CHAIN = 64
#: Share of training chains that switch language in the middle, as mixed texts do.
SWITCHED = 0.3
PASSES, RATE = 4, 0.3

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Model(NamedTuple):
    """Languages, their weights for each feature, and the log weight of following each other."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _describe(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the words' features (words x 7) and of all n-grams, the n-grams' words, and word ends by text."""
    texts = texts._replace(data=_LOWER[texts.data])
    words = find_words(texts, _LETTER)
    part = Hasher(texts.data)
    a, b = words.starts, words.ends
    fixed = [part(a, b)]
    for size in (1, 2, 3):
        fixed += [part(a, np.minimum(a + size, b)), part(np.maximum(b - size, a), b)]
    size = np.uint64(FEATURES)
    fixed = np.stack([mix(x + np.uint64(i)) % size for i, x in enumerate(fixed)], 1).astype(np.int64)
    counts = np.maximum(b - a - 2, 0)
    word = np.repeat(np.arange(len(a)), counts)
    begin = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + a[word]
    grams = (mix(part(begin, begin + 3) + np.uint64(99)) % size).astype(np.int64)
    return fixed, grams, word, words.rows


def _emissions(weights: np.ndarray, fixed: np.ndarray, grams: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Log weight of each language for each word."""
    out = weights[fixed].sum(1)
    for k in range(weights.shape[1]):
        out[:, k] += np.bincount(word, weights[grams, k], len(out))
    return out


def _chains(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text cut into chains: word indices (chains x ``CHAIN``, -1 beyond the end) and texts."""
    counts = -(-np.diff(rows) // CHAIN)
    text = np.repeat(np.arange(len(counts)), counts)
    first = rows[:-1][text] + CHAIN * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = first[:, None] + np.arange(CHAIN)
    return np.where(at < rows[1:][text][:, None], at, -1), text


def marginals(emissions: np.ndarray, transitions: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chains x words x languages): probabilities of words and of neighbours.

    ``there`` marks the words of each chain; what follows its last word changes nothing. The second
    result sums the probabilities of each pair of languages over all neighbours.
    """
    n, length, k = emissions.shape
    seen = np.where(there[:, :, None], np.exp(emissions - emissions.max(2, keepdims=True)), 1.0)
    step = np.exp(transitions)
    ahead, back = np.empty_like(seen), np.ones_like(seen)
    ahead[:, 0] = seen[:, 0]
    for i in range(1, length):
        ahead[:, i - 1] /= ahead[:, i - 1].sum(1, keepdims=True)
        ahead[:, i] = ahead[:, i - 1] @ step * seen[:, i]
    ahead[:, -1] /= ahead[:, -1].sum(1, keepdims=True)
    for i in range(length - 1, 0, -1):
        x = (seen[:, i] * back[:, i]) @ step.T
        back[:, i - 1] = np.where(there[:, i, None], x / x.sum(1, keepdims=True), 1.0)
    words = ahead * back
    words /= words.sum(2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (seen * back)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return words, pairs[there[:, 1:]].sum(0) if length > 1 else np.zeros((k, k))


def fit(texts: list[str], languages: list[str]) -> Model:
    """Learn from whole texts of one language each; some chains are made of two texts."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], np.int64)
    model = Model(names, np.zeros((FEATURES, len(names))), np.zeros((len(names), len(names))))
    if not texts:
        return model
    fixed, grams, word, rows = _describe(next(texts_of(pa.array(texts), 2**62)))
    chains, text = _chains(rows)
    # Chains from anywhere in a text, by hash: its opening may be a notice that many texts share.
    chains = chains[np.lexsort((mix(np.arange(len(chains), dtype=np.uint64)), text))]
    chains = chains[np.arange(len(chains)) - np.searchsorted(text, text) < -(-TRAIN_WORDS // CHAIN)]
    truth = np.repeat(label, np.diff(rows))
    random = np.random.default_rng(7)
    first_gram = np.searchsorted(word, np.arange(len(fixed) + 1))
    squares, step_squares = np.full(model.weights.shape, 1e-6), np.full(model.transitions.shape, 1e-6)
    for _ in range(PASSES):
        order = random.permutation(len(chains))
        for some in np.array_split(order, max(1, len(order) // 64)):
            at = chains[some].copy()
            switched = np.flatnonzero(random.random(len(at)) < SWITCHED)
            cut = random.integers(1, CHAIN, len(switched))
            other = chains[random.integers(0, len(chains), len(switched))]
            full = (at[switched] >= 0).all(1)
            late = np.arange(CHAIN) >= cut[:, None]
            at[switched] = np.where(late & full[:, None], np.where(late, np.roll(other, 0, 1), -1), at[switched])
            at = np.take_along_axis(at, np.argsort(at < 0, axis=1, kind="stable"), 1)
            there = at >= 0
            own = at[there]
            counts = first_gram[own + 1] - first_gram[own]
            gram_word = np.repeat(np.arange(len(own)), counts)
            own_grams = grams[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                              + first_gram[own][gram_word]]
            emissions = np.zeros((*at.shape, len(names)))
            emissions[there] = _emissions(model.weights, fixed[own], own_grams, gram_word)
            found, pairs = marginals(emissions, model.transitions, there)
            wrong = found[there] - np.eye(len(names))[truth[own]]
            feature = np.concatenate([fixed[own].reshape(-1), own_grams])
            error = np.concatenate([np.repeat(wrong, fixed.shape[1], axis=0), wrong[gram_word]]) / len(some)
            used, back = np.unique(feature, return_inverse=True)
            slope = np.stack([np.bincount(back, error[:, k], len(used)) for k in range(len(names))], 1)
            squares[used] += slope**2
            model.weights[used] -= RATE * slope / np.sqrt(squares[used])
            follow = there[:, 1:]
            np.subtract.at(pairs, (truth[at[:, :-1][follow]], truth[at[:, 1:][follow]]), 1.0)
            pairs /= len(some)
            step_squares += pairs**2
            model.transitions[:] -= RATE * pairs / np.sqrt(step_squares)
    return model


def train_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """A model of the languages that ``docs`` names, from ``TRAIN_DOCS`` different texts of each at most.

    Rows without a language or text are left out. Without any, the model knows no language.
    """
    known = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()
    # One row for each language, from its different texts, however often each is copied. Twice the texts that are wanted.
    different = known.select("lang", F.xxhash64("text").alias("rank")).distinct()
    shares = F.broadcast(different.groupBy("lang").agg((2 * TRAIN_DOCS / F.count("*")).alias("share")))
    some = (known.join(shares, "lang").where(F.pmod(F.xxhash64("text"), F.lit(10**6)) < 10**6 * F.col("share"))
            .select("lang", "text").distinct().withColumn("rank", F.xxhash64("text")))
    texts: dict[str, list[str]] = {}
    for row in sorted(some.collect(), key=lambda x: (x.lang, x.rank, x.text)):
        own = texts.setdefault(row.lang, [])
        if len(own) < TRAIN_DOCS:
            own.append(row.text)
    return fit([t for own in texts.values() for t in own], [name for name, own in texts.items() for _ in own])


def identify(texts: Texts, model: Model) -> tuple[list[str], np.ndarray]:
    """Language of each text and the mean probability of that language over its words."""
    fixed, grams, word, rows = _describe(texts)
    n, k = len(rows) - 1, len(model.languages)
    total = np.zeros((n, k))
    chains, text = _chains(rows)
    if len(chains) and k:
        there = chains >= 0
        emissions = np.zeros((*chains.shape, k))
        emissions[there] = _emissions(model.weights, fixed, grams, word)[chains[there]]
        sums = (marginals(emissions, model.transitions, there)[0] * there[:, :, None]).sum(1)
        for i in range(k):
            total[:, i] = np.bincount(text, sums[:, i], n)
    counts = np.diff(rows)
    found = [model.languages[i] for i in total.argmax(1)] if k else ["und"] * n
    score = total.max(1, initial=0.0) / np.maximum(counts, 1)
    plain = np.append(0, np.cumsum(_LETTER[:128][texts.data % 128] & (texts.data < 128)))[texts.offsets]
    for i in np.flatnonzero(np.diff(plain) == 0):
        # No letter from A to Z: other scripts have letters too, signs and emoji aren't any.
        own = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        if not any(c.isalpha() for c in own):
            found[i], score[i] = "und", 0.0
    return found, score


def language_of(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text; ``und`` and 0 for null and texts without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identified(column: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for texts in texts_of(column, 1_000_000):
            found, score = identify(texts, shared.value)
            names += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                          ["lang", "score"])

    return identified(text)
