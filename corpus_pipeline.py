"""Prepares the documents of a folder for training a language model, one written stage after another."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.llm.byte_pairs import load_vocabulary, map_tokens
from feedcheck.llm.contamination import drop_contaminated
from feedcheck.llm.host_quality import drop_low_quality
from feedcheck.llm.near_duplicates import drop_near_duplicates
from feedcheck.llm.repeated_passages import remove_repeats
from feedcheck.sources.sinks import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that mostly does."""
    return drop_low_quality(docs).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't give away items of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return drop_contaminated(docs, benchmark).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, which decode to the text."""
    vocabulary = load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = map_tokens("text", vocabulary, lambda ids, texts: pa.StructArray.from_arrays([ids, texts], ["ids", "back"]),
                        "ids array<int>, back string")
    return docs.withColumn("_tokens", tokens).withColumns({
        "ids": F.col("_tokens.ids"),
        "n_tokens": F.size("_tokens.ids").cast("long"),
        "round_trip": F.col("_tokens.back") == F.coalesce("text", F.lit("")),
    }).drop("_tokens")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
