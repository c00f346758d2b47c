"""Licence names and notices in texts, found by votes for diagonals.

Every run of two and of four words in a text is looked up among those of known wordings. A hit at word
``i`` of the text and word ``j`` of a wording votes for the diagonal ``i - j``: where the wording stands
in the text, its hits agree. Words left out or put in move the rest to a diagonal nearby, so neighbouring
diagonals of a notice are merged, and the span they cover counts if it has enough of the notice's words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcheck.functions.joins import checked_broadcast
from feedcheck.sources.sinks import materialize

#: Share of a notice's words that a span needs; names of licences must be whole.
NOTICE_SHARE = 0.6
#: Words by which parts of one notice may be shifted against each other.
SHIFT = 8

#: Names of licences.
NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license"),
    ("bsd", "bsd license"),
    ("isc", "isc license"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
]

#: What licences have their users put into each file, or their first sentence.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache", "You may not use this file except in compliance with the license. You may obtain a copy of the license at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mpl", "This source code form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _words(text: Column) -> Column:
    """Runs of letters and digits and of all that isn't ASCII, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(rows: DataFrame) -> DataFrame:
    """``rows``, which have ``words``, once for each run of two or four words: ``size``, ``place`` and ``print``."""
    def shorter(array: str, less: int) -> Column:
        return F.slice(array, F.lit(1), F.greatest(F.size(array) - less, F.lit(0)))

    rows = rows.withColumn("_two", F.transform(shorter("words", 1), lambda w, i: F.xxhash64(w, F.get("words", i + 1))))
    rows = rows.withColumn("_four", F.transform(shorter("_two", 2), lambda h, i: F.xxhash64(h, F.get("_two", i + 2))))
    # explode() would first filter on the array's size, computing it anew in the filter.
    kept = [c for c in rows.columns if c not in ("_two", "_four")]
    rows = rows.select(*kept, F.greatest(F.size("words") - 1, F.lit(0)).alias("_twos"),
                       F.posexplode_outer(F.concat("_two", "_four")).alias("_at", "print")).where("print is not null")
    four = F.col("_at") >= F.col("_twos")
    return rows.select(*kept, "print", F.when(four, 4).otherwise(2).alias("size"),
                       F.when(four, F.col("_at") - F.col("_twos")).otherwise(F.col("_at")).alias("place"))


def known_wordings(spark: SparkSession) -> DataFrame:
    """``label, wording, share``: the names and notices above, and the share of words that each needs."""
    rows = [(*x, 1.0) for x in NAMES] + [(*x, NOTICE_SHARE) for x in NOTICES]
    return spark.createDataFrame(rows, "label string, wording string, share double")


def find_licenses(docs: DataFrame, wordings: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: the wordings found in each text.

    Each has its ``label`` and ``wording``, the number of ``places``, the ``first`` and ``last`` word at
    which one begins (from 0), and the ``share`` of its words found in the best place. ``wordings`` has
    ``label``, ``wording`` of two words at least (others are never found) and ``share``, the share of words
    needed; those that need all must stand without a gap. Null and empty texts have no words and no
    licences. Repeated rows get equal results. Columns named ``n_words`` or ``licenses`` are replaced.
    """
    known = (wordings.select("label", "wording", F.col("share").alias("needed"), _words(F.col("wording")).alias("words"))
             .distinct().withColumn("n", F.size("words")))
    marks = materialize(_runs(known).where("size = if(n < 4, 2, 4)").select(
        "label", "wording", "needed", "n", "print", F.col("place").alias("_own"),
        F.slice("words", F.col("place") + 1, F.col("size")).alias("_run")))
    rows = docs.select(F.xxhash64(doc_id, text).alias("_row"), _words(F.col(text)).alias("words"))
    # Words are compared too, as different ones may have equal hashes. A plain comparison would become part
    # of the join's key and take the words of every run, not just of hits.
    same = F.slice("words", F.col("place") + 1, F.col("size")) == F.col("_run")
    hits = _runs(rows).join(checked_broadcast(marks), "print").where(F.coalesce(same, F.lit(False)))
    wording = ["_row", "label", "wording", "needed", "n", "size"]
    votes = hits.groupBy(*wording, (F.col("place") - F.col("_own")).alias("diagonal")).agg(
        F.collect_set("_own").alias("own"), F.min("place").alias("start"))
    order = Window.partitionBy("_row", "label", "wording", "needed").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("needed") < 1, SHIFT).otherwise(0), F.lit(True))
    votes = votes.withColumn("_apart", apart.cast("long")).withColumn("span", F.sum("_apart").over(order))
    spans = votes.groupBy(*wording, "span").agg(F.min("start").alias("start"), F.flatten(F.collect_set("own")).alias("own"))
    covered = F.array_distinct(F.flatten(F.transform("own", lambda j: F.sequence(j, j + F.col("size") - 1))))
    spans = spans.withColumn("share", F.size(covered) / F.col("n")).where("share >= needed")
    found = spans.groupBy("_row", "label", "wording").agg(
        F.count("*").alias("places"), F.min("start").cast("long").alias("first"),
        F.max("start").cast("long").alias("last"), F.max("share").alias("share"))
    found = found.groupBy("_row").agg(F.sort_array(F.collect_list(
        F.struct("label", "wording", "places", "first", "last", "share"))).alias("licenses"))
    # Words are counted before the join, which then moves no text that the caller doesn't ask for.
    return (docs.drop("n_words", "licenses")
            .withColumns({"_row": F.xxhash64(doc_id, text), "n_words": F.size(_words(F.col(text))).cast("long")})
            .join(found, "_row", "left")
            .withColumn("licenses", F.coalesce("licenses", F.array().cast(found.schema["licenses"].dataType)))
            .drop("_row"))
