"""The operators of this package applied to whole tables of a folder.

Each function takes a session and a folder of Parquet tables and returns one
row per document, page or vector, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import (licenses, nearest, packing, pieces, quality, resampling, simhash,
                             substrings, token_trees, vector_groups, warc)
from stockledger.session import scratch_path

#: Documents scoring less are rejected.
KEEP_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def _tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces with a checksum of their ids and their place in a sequence."""
    tokens = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json", tokenizer_dir),
                                  capacity=4096, end_id=1)
    return packing.pack(tokens.select("doc_id", "piece", "start", "length",
                                      F.crc32("ids").alias("ids_crc32")), capacity=4096)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 words seen earlier are cut."""
    kept = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"),
                                     window=20, single_spaced=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from a classifier trained on the labels not held out."""
    known = labels.where(~is_held_out(F.col("doc_id")))
    model = quality.train(docs, known.select("doc_id", F.col("quality").alias("label")))
    return quality.score(docs, model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether it passes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = scored_documents(docs, _table(spark, folder, "labels"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives, equal pages stored once."""
    archives = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents before and after personal data and secrets are replaced."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    trees = token_trees.token_trees(_table(spark, folder, "documents"), ranks)
    return token_trees.recount(trees, ranks).select(
        "doc_id", "tokens_before", "tokens_after", "n_edits", "encoded_chars")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.95."""
    groups = vector_groups.near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.95)
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's pieces, and whether they decode to its text."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", "n_pieces", F.crc32("piece_ids").alias("ids_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_back"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the 5 % drawn by it."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                               percent=5, min_words=20)
