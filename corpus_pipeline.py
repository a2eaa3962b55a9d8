"""Prepares a document table for training: filter, deduplicate, trim and pack.

Every stage takes the session, the documents its predecessor kept and the folder
of the input tables.  ``run`` writes each stage's result as Parquet below the
shared checkpoint folder and reads it back for the next, so a later stage never
repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import queries, simhash, substrings
from stockledger.llm.row_keys import ROW_KEY, with_row_keys
from stockledger.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = queries.scored_documents(docs, labels)
    return scored.where(F.col("score") >= queries.KEEP_SCORE).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near duplicates, that with the smallest id.

    Rows are told apart by keys of their own, as ids may be missing or shared.
    """
    rows = with_row_keys(docs)
    groups = simhash.simhash_groups(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"),
                                    shingle_words=3, max_bits=3)
    kept = (groups.select(F.col("doc_id").alias(ROW_KEY), "component_id")
            .join(rows.select(ROW_KEY, "doc_id"), ROW_KEY)
            .groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))[ROW_KEY].alias(ROW_KEY)))
    return rows.join(kept, ROW_KEY, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 20 or more words that occur earlier; none is left empty."""
    kept = substrings.remove_repeats(docs, window=20)
    return (kept.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences of 4096 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
