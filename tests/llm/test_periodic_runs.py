"""Periodic runs against brute force, on made-up texts of few different words."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedcheck.llm import periodic_runs
from feedcheck.llm.words import mix


def runs_by_brute_force(words):
    """Start, length and smallest period of each run, found by comparing all words at all distances."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 9)), max_size=4), max_size=4))
def test_runs_equal_brute_force(parts):
    texts = [[w for part, times in text for w in part * times] for text in parts]
    rows = np.append(0, np.cumsum([len(x) for x in texts], dtype=np.int64))
    hashes = mix(np.array([w for x in texts for w in x], np.uint64) + np.uint64(1))
    want = [(start + int(first), length, q) for first, text in zip(rows, texts) for start, length, q in runs_by_brute_force(text)]
    assert [tuple(map(int, x)) for x in periodic_runs.find_runs(hashes, rows).T] == want


def test_one_word_over_and_over_is_one_run():
    rows = np.array([0, 300_000])
    assert periodic_runs.find_runs(np.full(300_000, 7, np.uint64), rows).T.tolist() == [[0, 300_000, 1]]


def test_report_of_runs(spark):
    texts = ["a b a b\ta b a b c", "  x y\n", "", None, "no no no no no no no no then go on go on go on go on", "no no no no no"]
    rows = [(i, x, "old") for i, x in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, runs string")
    found = periodic_runs.report_runs(docs).orderBy("doc_id").collect()
    assert len(found) == 7 and found[0] == found[1]
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = runs_by_brute_force(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == (longest or (None,) * 3)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if longest else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    kept = periodic_runs.collapse_runs(docs.where("doc_id = 4").drop("runs"))
    assert kept.first().text == "no then go on " and kept.columns == ["doc_id", "text", "runs"]
    assert periodic_runs.report_runs(docs.limit(0)).count() == 0
