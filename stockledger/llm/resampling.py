"""Draws the documents that look most like a target collection.

Texts become hashed bags of word n-grams.  How much more often a bucket occurs in
the target than in all documents gives its gain, a document's weight is the sum
of the gains of its features, and weights plus Gumbel noise draw documents in
proportion to their importance, without replacement.

A text is handled as UTF-8 bytes: one pass through a 256-byte table lower-cases
ASCII letters and blanks every separator, ``bytes.split`` gives the words, and a
CRC-32 that takes the hash of the shorter n-gram as its seed extends it by a word
without joining strings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import floor, log
from zlib import crc32

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.text_blocks import text_blocks
from stockledger.session import ensure_checkpoint_dir

#: Digits, letters and all bytes of non-ASCII characters make up words; the rest separates them.
WORD_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
LONGEST_RUN = 3
_SLICE = 1 << 20


def _word_slices(text: bytes, size: int) -> Iterator[tuple[list[bytes], int]]:
    """Words of a text, about ``size`` bytes at a time, and how many of them start runs.

    The last words of a slice come again at the head of the next, where their runs go on.
    """
    text, at, held = text.translate(WORD_TABLE), 0, []
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        words, at = held + text[at:end].split(), end
        starts = len(words) if at == len(text) else max(0, len(words) - LONGEST_RUN + 1)
        yield words, starts
        held = words[starts:]


def feature_hashes(text: bytes, size: int = _SLICE) -> Iterator[tuple[int, Iterator[int]]]:
    """Per slice of the text: its number of new words, and the CRC-32 of every run of 1 to 3 words."""
    for words, starts in _word_slices(text, size):
        runs = [list(map(crc32, words[:starts]))]
        extensions = [b" " + word for word in words]
        for length in range(1, LONGEST_RUN):
            runs.append(list(map(crc32, extensions[length:starts + length], runs[-1])))
        yield starts, chain.from_iterable(runs)


def _count_batches(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Features per bucket of a whole partition."""
    found: Counter[int] = Counter()
    for _, texts in text_blocks(batches):
        for text in texts:
            for _, hashes in feature_hashes(text):
                found.update(map(buckets.__rmod__, hashes))
    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                     names=["bucket", "n"])


def bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    """Number of features of all texts in each bucket; only ``buckets`` numbers leave Spark."""
    rows = (docs.select("text").mapInArrow(partial(_count_batches, buckets=buckets), "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = [0] * buckets
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    n, corpus_size, target_size = len(corpus), sum(corpus), sum(target)
    return [floor(1000 * log(float((t + 1) * (corpus_size + n)) / float((s + 1) * (target_size + n))))
            for s, t in zip(corpus, target)]


def _weight_batches(batches: Iterator[pa.RecordBatch], gains: Broadcast) -> Iterator[pa.RecordBatch]:
    gain_of, bucket_of = gains.value.__getitem__, len(gains.value).__rmod__
    for batch, texts in text_blocks(batches):
        rows = []
        for text in texts:
            n_words = weight = 0
            for new_words, hashes in feature_hashes(text):
                n_words += new_words
                weight += sum(map(gain_of, map(bucket_of, hashes)))
            n_features = sum(max(0, n_words - shorter) for shorter in range(LONGEST_RUN))
            rows.append((n_words, n_features, weight))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in zip(*rows))],
            names=["doc_id", "n_words", "n_features", "weight"])


def _ranked(rows: DataFrame, order: list, counted: str) -> DataFrame:
    """``rows`` with ``rank`` (from 1) in the given order, and in ``total`` how many are ``counted``.

    Rows are sorted across partitions; only the partitions' sizes meet in one place.
    The checkpoint fixes the order, whatever is computed again later.
    """
    place = F.monotonically_increasing_id()  # partition number, then place within it
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", place).withColumn("_part", F.shiftright("_place", 33)).checkpoint())
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.count_if(counted).alias("counted"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select("_part", before.alias("_before"), F.sum("counted").over(whole).alias("total"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn("rank", F.col("_before") + within + 1).drop("_part", "_place", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``target``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``; other
    columns are ignored.  Returns one row per document: ``doc_id, n_features,
    weight, score`` and ``rank``, from 1 for the highest score, null if not drawn.
    Equal scores rank the smaller doc_id first.  A null or empty text has no
    features and weight 0.  Rows that share a doc_id share their noise; a missing
    doc_id counts as an empty one and ranks first among equal scores.  With an
    empty target all gains come from the smoothing alone.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weighed = docs.select("doc_id", "text").mapInArrow(
        partial(_weight_batches, gains=spark.sparkContext.broadcast(gains)),
        "doc_id long, n_words long, n_features long, weight long").checkpoint()  # read twice for its order
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = (weighed.withColumn("score", F.col("weight") + noise)
              .withColumn("_long_enough", F.col("n_words") >= min_words))
    ranked = _ranked(scored, [F.desc("_long_enough"), F.desc("score"), F.asc("doc_id"), F.asc("n_words")],
                     "_long_enough")
    drawn = F.col("rank") <= F.floor(F.col("total") * percent / 100)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank")).alias("rank"))
