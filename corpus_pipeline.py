"""Prepares a training corpus: from raw documents to packed sequences.

Each stage reads all that the one before it kept and its result is written as
Parquet, so a stage that fails can start again from there.  The first four
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import language, mixing, packing, repeats, similarity
from wareflow.llm.jobs import read, tokenizer_path
from wareflow.llm.tables import stored

# Compressed texts look small enough to broadcast but need many times that room,
# so joins that carry texts on either side are told to shuffle and merge.
SHUFFLED = "merge"

LEAST_SHARE = 0.35  # of a text's bytes that the network must give to its language


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the whole row as its id, since ids may repeat."""
    return docs.withColumn("doc_id", F.xxhash64(*docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts in no recognisable language; names the language if it is missing.

    Null texts and texts without a letter have no language.  Each row is judged
    by its own text, and repeated rows alike.
    """
    found = language.identify_language(by_row(docs)).where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    found = found.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "row_id")
    return docs.withColumn("row_id", F.xxhash64(*docs.columns)).join(
        found.hint(SHUFFLED), "row_id").withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies,
    and one of the rows that repeat its id and text.  Null and empty texts have
    no copies and stay."""
    first = similarity.similar_documents(docs, length=5, percent=80).where(
        "doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(
        *docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that occur earlier; documents of which nothing is left go.
    Empty texts stay, null ones as empty, and repeated rows are one document."""
    left = repeats.remove_repeats(docs, characters=True).where(
        "n_removed < n_bytes or n_bytes = 0").select(
        "doc_id", "version", F.col("kept").cast("string").alias("text")).dropDuplicates(
        ["doc_id", "version"])
    rows = docs.withColumn("version", F.xxhash64("text")).drop("text", "n_chars")
    return rows.join(left.hint(SHUFFLED), ["doc_id", "version"]).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out whole documents as the mix of sources takes them.

    Documents without words are left out.  Repeated rows are taken as often as
    all of them together.
    """
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mixing.mix_sources(by_row(docs)).groupBy(F.col("doc_id").alias("row_id")).agg(
        F.sum(times).cast("int").alias("times")).where("times > 0")
    rows = docs.withColumn("row_id", F.xxhash64(*docs.columns)).dropDuplicates(["row_id"])
    return rows.join(taken.hint(SHUFFLED), "row_id").withColumn(
        "time", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in training sequences; a null or empty
    text is its end mark alone, and repeated rows are packed like others."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", known_language),
    ("near-copy removal", without_near_copies),
    ("repeated-passage removal", without_repeated_passages),
    ("source mixing", weighted_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
