"""Phrases of made-up texts against counts of all phrases."""

import collections
import re

import numpy as np
import pytest

from feedcheck.llm import collocations


def by_counting(rows, least, best):
    """The best phrases of each language, from the counts of all phrases of up to three words."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        scores = {p: min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                  for p, a in n.items() if len(p) > 1 and a >= least}
        gone = {q for p in scores if len(p) == 3 for q in (p[:2], p[1:]) if 100 * n[p] >= 50 * n[q]}
        order = sorted((-score, -n[p], " ".join(p).encode(), p, k) for p, (score, k) in scores.items() if p not in gone)
        out += [(lang, i, phrase.decode(), -a, n[p[:k]], n[p[k:]], total[lang], -score)
                for i, (score, a, phrase, p, k) in enumerate(order[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("reach", [1, 40, 10**6])
def test_phrases_equal_those_found_by_counting(spark, monkeypatch, reach):
    # A short reach needs several passes, a long one counts all phrases at once.
    for name, value in (("MIN_COUNT", 3), ("BEST", 60), ("REACH", reach), ("FURTHER", 3)):
        monkeypatch.setattr(collocations, name, value)
    random = np.random.default_rng(3)
    pieces = ["New York", "new york city", "the", "of the", "é", "a a a", "x. y", "z,", "\t", "\n", "in", "Rio de Janeiro", "rio", "?"]
    pieces += [f"w{i}" for i in range(12)]
    rows = [(lang, " ".join(random.choice(pieces, 40))) for lang in ("en", "en", "en", "de", None) for _ in range(15)]
    rows += [("en", None), ("fr", ""), ("fr", "one word"), rows[0], rows[0], ("und", "the the the the")]
    docs = spark.createDataFrame([(*x, "old") for x in rows], "lang string, text string, score string")
    found = collocations.find_collocations(docs)
    assert sorted(map(tuple, found.collect())) == by_counting(rows, 3, 60)


def test_scores_of_large_counts_are_exact(spark):
    a, left, right = 4 * 10**12 + 1, 5 * 10**12 + 3, 6 * 10**12 + 7
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations._score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_no_texts_have_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
