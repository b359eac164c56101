"""The corpus jobs: each reads its table from a folder and applies an operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import (
    language,
    lexical,
    likelihood,
    minhash,
    mixing,
    negatives,
    neighbours,
    packing,
    pages,
    perplexity,
    repeats,
    sharding,
    similarity,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 8 and its place there."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.interleaved_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix takes from every document."""
    return mixing.mix_sources(read(spark, folder, "documents")).select(
        "doc_id", F.col("size"), "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document piece's place in the training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_path())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    return perplexity.quality_rules(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify_language(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return pages.extract_main_text(read(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_vectors(read(spark, folder, "embeddings"))


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Five hard negatives for each of five positives of every hundredth embedding.

    Components are cut to 1/256, which makes all scores exact.  A seventh of the
    rows gets the next label first, as labels collected from users are partly wrong.
    """
    rows = read(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return negatives.hard_negatives(rows.where(finite).select(
        "vec_id", label.alias("label"), vector.alias("vector")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents nearest to every benchmark item by the words they share."""
    return lexical.ranked_search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 4-word runs, similarity 0.85."""
    return similarity.similar_documents(read(spark, folder, "documents")).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    groups = minhash.minhash_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.col("size").alias("n_shingles"), "component_id",
                         (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a fifth of them is held out."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return likelihood.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")
