"""Corpus jobs: each operator over its whole table, one function per job.

Every job takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (
    bpe, decontamination, hard_negatives, html_extraction, language_id, license_scan, line_dedup, pii, sharding, simhash,
    source_divergence, toxicity, vector_search,
)
from lendscope.sources.tables import read_table

#: File of the tokenizer in the folder named by the environment variable TOKENIZER_DIR.
TOKENIZER_FILE = "byte_bpe_50k.json"


def _hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest document id."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document: how many, which, and where."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", license_scan.license_notices(F.col("text")).alias("notices"))
    return found.select(
        "doc_id", F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
        F.array_max("notices.coverage").alias("best_coverage"), "notices",
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality and of toxicity for every document, and the verdict on toxicity.

    Exactly 0.5 means that nothing was learned about toxicity, so it is no verdict against a document.
    """
    docs = read_table(spark, root, "documents")
    chain = toxicity.train(docs, read_table(spark, root, "labels"), ["quality", "toxic"])
    scored = docs.select("doc_id", toxicity.probabilities(docs, F.col("text"), chain).alias("p"))
    return scored.select(
        "doc_id", F.col("p.quality").alias("p_quality"), F.col("p.toxic").alias("p_toxic"),
        (F.col("p.toxic") > 0.5).alias("toxic"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard (of 24) and slot of every document in a reproducible shuffle."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = decontamination.benchmark_overlap(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=13
    )
    n_hit = decontamination.hit_words(F.col("hits"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        _hex_digest(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), n_hit).alias("contaminated"),
    )


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and secrets in every document: counts by kind and the position of each find.

    Counts and digest of the four pattern kinds cover what the patterns find; ``n_secret``
    and ``spans`` also cover what the tagger adds.
    """
    docs = read_table(spark, root, "documents")
    tagger = pii.learn_from_examples(docs)
    found = docs.select("doc_id", pii.personal_data(docs, F.col("text"), tagger).alias("f")).select("doc_id", "f.*")
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in pii.KINDS]
    secrets = F.size(F.filter("spans", lambda s: s["kind"] == "secret")).cast("bigint")
    return found.select(
        "doc_id", *counts, _hex_digest(_listed("base")).alias("base_sha256"), _listed("spans").alias("spans"),
        secrets.alias("n_secret"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(docs, F.col("text"), model).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    return token_digests(spark, read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode each text of ``docs`` with the tokenizer file and digest both results."""
    definition = bpe.read_definition(spark, tokenizer)
    decoded = docs.select("doc_id", bpe.round_trip(spark, F.col("text"), definition).alias("t")).select("doc_id", "t.*")
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        _hex_digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), _hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 50 words or more that repeat earlier text."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents"), min_words=50)


def hard_negative_examples(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its five best matches of the same label.

    Every seventh label is moved on by one first, so that the labels are as noisy as hand-made ones.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length."""
    return html_extraction.extract_main_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def source_wording(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in wording, and the terms that mark each of them."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))
