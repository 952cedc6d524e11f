"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the documents its predecessor kept, is written as Parquet and read
again by the next, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import decontamination, jobs, line_dedup, simhash, toxicity
from lendscope.llm.storage import stored
from lendscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the trained chain does not judge toxic.

    Exactly 0.5 means that nothing was learned about toxicity, so such documents stay.
    """
    chain = toxicity.train(docs, read_table(spark, sf_dir, "labels"), ["quality", "toxic"])
    return docs.where(toxicity.probabilities(docs, F.col("text"), chain)["toxic"] <= 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 50 words or more that repeat earlier text out of the documents."""
    kept = line_dedup.drop_repeated_lines(docs, min_words=50)
    return kept.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are free of benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=13)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents that remain."""
    return jobs.token_digests(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
