"""Byte-pair encoding and decoding of text columns.

The symbols of many different words lie in one flat array. Each round looks up every pair of
neighbours in the sorted table of merges, takes the pair that was learned first in each word and
merges it wherever it stands, until no word has a known pair. A word that repeats is encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedcheck.llm.words import ranges

#: How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for text that has only the first 256 characters of Unicode, where the classes can be written out.
_PLAIN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]+"
    r"| ?[0-9\xb2\xb3\xb9\xbc-\xbe]+"
    r"| ?[^A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe\t-\r \x85\xa0]+"
    r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"
)
#: A Python worker forgets the words that it has encoded when they are more, or have more ids, than this.
KNOWN_WORDS, KNOWN_IDS = 200_000, 2_000_000
#: Rows that are encoded or decoded together.
ROWS_AT_ONCE = 250

_NEVER = np.int64(2**62)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary read from the JSON file of a public tokenizer."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocab, letters = model["model"]["vocab"], _byte_letters()
        special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        self.special = special
        self._cut = regex.compile("(" + "|".join(regex.escape(x) for x in sorted(special, key=len, reverse=True)) + ")")
        self._words, self._plain_words = regex.compile(WORD_PATTERN), re.compile(_PLAIN_PATTERN)
        self._byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self._byte_ids[byte] = vocab[letter]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["model"]["merges"]]
        left, right, both = (np.array([vocab[x] for x in xs], np.int64) for xs in
                             ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._merged = keys[order], order.astype(np.int64), both[order]
        tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        self._tokens = tokens
        self._forget()

    def _forget(self) -> None:
        """Keep only the special tokens of the words encoded so far."""
        self._known = {token: i for i, token in enumerate(self.special)}
        self._ids = np.array([*self.special.values()], np.int32)
        self._counts = np.ones(len(self.special), np.int64)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done_ids, done_words = [], []
        while len(ids):
            keys = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = (self._keys[at] == keys) & (word[:-1] == word[1:])
            ranks = np.append(np.where(known, self._ranks[at], _NEVER), _NEVER)
            firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(firsts, len(ids)))
            best = np.repeat(np.minimum.reduceat(ranks, firsts), sizes)
            open_ = best < _NEVER
            hits = np.flatnonzero((ranks == best) & open_)
            # In a run like "aaa" pairs overlap: every second one, from the left, is merged.
            runs = np.append(True, np.diff(hits) > 1) if len(hits) else np.zeros(0, bool)
            begins = hits[runs]
            hits = hits[(hits - begins[np.cumsum(runs) - 1]) % 2 == 0] if len(hits) else hits
            done_ids.append(ids[~open_])
            done_words.append(word[~open_])
            ids[hits] = self._merged[at[hits]]
            open_[hits + 1] = False
            ids, word = ids[open_], word[open_]
        word = np.concatenate(done_words) if done_words else word
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_ids or [ids])[order], np.bincount(word, minlength=len(words))

    def _cut_words(self, text: str) -> list[str]:
        words: list[str] = []
        for part in self._cut.split(text) if self.special else [text]:
            if part in self.special:
                words.append(part)
                continue
            try:
                part.encode("latin-1")
                words += self._plain_words.findall(part)
            except UnicodeEncodeError:
                words += self._words.findall(part)
        return words

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's ids begin and end."""
        cut = [self._cut_words(text) for text in texts]
        if len(self._known) > KNOWN_WORDS or len(self._ids) > KNOWN_IDS:
            self._forget()
        known = self._known
        new = list(set().union(*cut).difference(known))
        ids, counts = self._merge([w.encode() for w in new])
        known.update(zip(new, range(len(known), len(known) + len(new))))
        self._ids = np.append(self._ids, ids.astype(np.int32))
        self._counts = np.append(self._counts, counts)
        ends = [0, *accumulate(map(len, cut))]
        at = np.fromiter(map(known.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1])
        counts = self._counts[at]
        return (self._ids[ranges((np.cumsum(self._counts) - self._counts)[at], counts)],
                np.append(0, np.cumsum(counts))[ends])

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that aren't UTF-8 become U+FFFD. An unknown id is an error."""
        return b"".join(map(self._tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _read(definition: str) -> BytePairs:
    return BytePairs(definition)


def _by_rows(column: pa.Array, do: Callable[[pa.Array], pa.Array]) -> pa.Array:
    return pa.concat_arrays([do(column.slice(i, ROWS_AT_ONCE)) for i in range(0, max(len(column), 1), ROWS_AT_ONCE)])


def _encode(texts: pa.Array, pairs: BytePairs) -> pa.Array:
    ids, ends = pairs.encode(texts.fill_null("").to_pylist())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


def _decode(ids: pa.Array, pairs: BytePairs) -> pa.Array:
    flat = ids.flatten().to_numpy(zero_copy_only=False).tolist()
    ends = [0, *accumulate(pc.list_value_length(ids).fill_null(0).to_pylist())]
    return pa.array([pairs.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file, read where the job starts and sent to the executors (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_text(text: Column | str, vocabulary: Broadcast) -> Column:
    """Token ids (``array<int>``) of a text column; null counts as empty text, which has none.

    The text of a special token becomes that token, as the public tokenizers do by default.
    """

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        pairs = _read(vocabulary.value)
        return _by_rows(column, lambda texts: _encode(texts, pairs))

    return encode(text)


def decode_ids(ids: Column | str, vocabulary: Broadcast) -> Column:
    """Text of a column of token ids; null and an empty array give empty text."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        pairs = _read(vocabulary.value)
        return _by_rows(column, lambda some: _decode(some, pairs))

    return decode(ids)


def map_tokens(text: Column | str, vocabulary: Broadcast, do: Callable[[pa.Array, pa.Array], pa.Array],
               kind: str) -> Column:
    """What ``do`` makes of the token ids of texts and of the texts decoded from these ids, as type ``kind``.

    Null counts as empty text. Each text is encoded once here, while Spark would encode it anew for
    every Python function that takes the column of ``encode_text``.
    """

    @F.arrow_udf(kind)
    def apply(column: pa.Array) -> pa.Array:
        pairs = _read(vocabulary.value)

        def some(texts: pa.Array) -> pa.Array:
            ids = _encode(texts, pairs)
            return do(ids, _decode(ids, pairs))

        return _by_rows(column, some)

    return apply(text)
