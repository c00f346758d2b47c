"""Reports on the text tables of a folder: one function of (spark, tables_dir) each."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.llm import (
    byte_pairs, class_model, collocations, contamination, host_quality, license_texts, near_duplicates, page_text,
    repeated_passages, url_rules, word_languages, word_quality,
)
from feedcheck.sources.sinks import materialize

#: Host, path prefix and verdict of the rules for crawled pages.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one part of ``parts`` by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = materialize(host_quality.measure_text(docs).drop("text"))
    return host_quality.judge_measured(measured).select("doc_id", *host_quality.MEASURES, "base_failed", "kept")


def _digests(ids: pa.Array, texts: pa.Array) -> pa.Array:
    """Number of token ids, and digests of them as little-endian unsigned 32-bit integers and of the texts."""
    data, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), np.asarray(ids.offsets)
    return pa.StructArray.from_arrays([
        pa.array(np.diff(ends), pa.int64()),
        pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts.to_pylist()], pa.string()),
    ], ["n_tokens", "ids_sha256", "decoded_sha256"])


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = byte_pairs.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = byte_pairs.map_tokens("text", vocabulary, _digests,
                                  "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return _table(spark, tables_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near-duplicates, and whether it is that one."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs).select("doc_id", "group_id", "first")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the others."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _held_out(3, 1))
    model = word_languages.train_languages(docs.where("not held_out and doc_id is not null"))
    found = docs.select("doc_id", "held_out", word_languages.language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is labelled as good, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _held_out(3, 1))
    labels = _table(spark, tables_dir, "labels").where(~_held_out(3, 1))
    model = word_quality.train_quality(docs.where("not held_out"), labels)
    scored = docs.select("doc_id", "held_out", word_quality.score_quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that benchmark items have too, and a digest of these items' ids."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a class-based model of nine tenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = class_model.score_texts(docs, ~_held_out(10, 0))
    return scored.select("doc_id", _held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without its site's template."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = page_text.extract_pages(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


#: Names of licences that the report counts by themselves.
LICENSE_NAMES = ["gnu general public license", "apache license", "cc by", "mit license"]


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and how often and where it has the most common names."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = license_texts.find_licenses(docs, license_texts.known_wordings(spark))
    named = F.filter("licenses", lambda x: x["wording"].isin(LICENSE_NAMES))

    def joined(items: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(items, lambda x: x["label"]))), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.aggregate("named", F.lit(0).cast("long"), lambda n, x: n + x["places"]).alias("n_base"),
        F.array_min("named.first").alias("first_word"), F.array_max("named.last").alias("last_word"),
        joined(F.col("named")).alias("base_labels"), joined(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"))


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return collocations.find_collocations(_table(spark, tables_dir, "documents").select("lang", "text"))
