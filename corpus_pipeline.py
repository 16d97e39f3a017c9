"""From raw documents to tokens for training: filter, de-duplicate, mask personal data, mix and encode.

Each stage takes what the one before it kept, written as Parquet and read
again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import bpe, mixing, pii, quality, queries, simhash
from cartlens.llm.columns import unused
from cartlens.sources.tables import read_table
from cartlens.sources.workspace import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose thresholds come from the labelled ones."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    masked = pii.replace_personal_data(docs, queries.SURROGATE_KEY, *unused(docs, "n_replaced"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, repeated for each epoch that takes them."""
    return mixing.draw_mix(docs, queries.mix_levels(), queries.MIX, *unused(docs, "epoch")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.read_ranks(queries.RANKS))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", draw_mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; returns the last stage's table."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
