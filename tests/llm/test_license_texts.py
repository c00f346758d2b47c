"""Licence names and notices in made-up texts, against a plain search and known places."""

import re

import numpy as np

from feedcheck.llm import license_texts
from feedcheck.llm.license_texts import NAMES, NOTICES


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_names_are_found_wherever_they_stand(spark):
    random = np.random.default_rng(1)
    parts = ["MIT", "license", "cc", "by", "NC", "gnu", "general", "public", "the", "Apache", "é", "-", "\n"]
    texts = [" ".join(random.choice(parts, n)) for n in random.integers(0, 80, 150)]
    texts += [None, "", "cc", "CC-BY", "ccby", "the GNU General\nPublic-License", "cc by " * 5000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    found = license_texts.find_licenses(docs, license_texts.known_wordings(spark)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = words_of(texts[row.doc_id])
        want = []
        for label, name in set(NAMES):
            name_words = name.split()
            at = [i for i in range(len(words)) if words[i : i + len(name_words)] == name_words]
            if at:
                want.append((label, name, len(at), at[0], at[-1], 1.0))
        assert row.n_words == len(words) and [tuple(x) for x in row.licenses] == sorted(want)


def test_a_changed_notice_is_found_and_single_phrases_of_it_are_not(spark):
    notice = words_of(dict(NOTICES)["mit"])
    changed = notice[:12] + ["called", "the", "program"] + notice[12:30] + notice[33:]
    texts = ["intro words " + " ".join(changed).upper() + " end", " ".join(notice[:15]), " ".join(notice + ["x"] * 30 + notice)]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[0])], "doc_id long, text string")
    found = license_texts.find_licenses(docs, license_texts.known_wordings(spark)).collect()
    by_id = {row.doc_id: row.licenses for row in found}
    assert len(found) == 5 and by_id[1] == []
    (one,) = by_id[0]
    assert (one.label, one.places, one.first) == ("mit", 1, 2) and 0.8 < one.share < 1 and by_id[None] == [one]
    (two,) = by_id[2]
    assert (two.places, two.first, two.last, two.share) == (2, 0, len(notice) + 30, 1.0)


def test_empty_tables_have_no_licenses(spark):
    docs, known = spark.createDataFrame([(1, "MIT license")], "doc_id long, text string"), license_texts.known_wordings(spark)
    assert license_texts.find_licenses(docs.limit(0), known).count() == 0
    assert license_texts.find_licenses(docs, known.limit(0)).first().licenses == []
