"""Prepare a corpus for training: filter, de-duplicate, mix and encode its documents.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the input tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import exact_dedup, near_duplicates, piece_sampling, quality_rules, source_mix
from eventide.llm.tables import stored
from eventide.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the base rules and the learned quality rules keep."""
    rules = quality_rules.learn(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.judged(docs, rules).where("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 over five-word n-grams."""
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return source_mix.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's sampled pieces, from which its text can be decoded."""
    sampler = piece_sampling.piece_sampler(spark, piece_sampling.model_path())
    return piece_sampling.encode(docs, sampler).select(
        "row.doc_id", "row.lang", "row.source", F.size("pieces").alias("n_pieces"), "lossless", "pieces")


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is stored for the next."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
