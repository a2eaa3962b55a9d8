"""A text quality classifier with learned subword embeddings.

Words, word pairs and character n-grams are hashed to rows of an embedding table.  A text is
the average of its rows, whatever its length, followed by a softmax over two
classes.  Embeddings and output layer are trained together by stochastic
gradient descent on a bounded sample of labelled texts.

Averaging and the output layer are linear, so for scoring each row shrinks to
one number, its share of the log-odds; whole corpora are scored at the cost of a
table look-up per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stockledger.llm.text_blocks import Words, text_blocks

GRAM_SIZES = (3, 4)
#: Neutral rows averaged into every text, so that a few n-grams alone decide little.
NEUTRAL = 50
BUCKET_BITS = 18
_BASE = np.uint32(0x01000193)
_SPACES = np.array([32 if b in (9, 10, 11, 12, 13) else b for b in range(256)], dtype=np.uint8)


@dataclass
class Classifier:
    """Embedding table, output weights of the two classes and their bias."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Each bucket's share of the log-odds of class 1, and the constant share."""
        weights = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)
        return weights, float(self.bias[1] - self.bias[0])


def subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a block's words, word pairs and n-grams; each with the bounds of the texts.

    Pairs combine their hashes so that a word repeated at once gives the same
    bucket whatever the word.  N-grams lie within a word and may hold the white
    space beside it.
    """
    words = Words(texts)
    shift, word_shift = np.uint32(32 - BUCKET_BITS), np.uint64(64 - BUCKET_BITS)
    hashes = words.hashes()
    yield (hashes >> word_shift).astype(np.int32), words.text_words
    inside = np.ones(hashes.size, dtype=bool)
    inside[words.text_words[:-1][np.diff(words.text_words) > 0]] = False  # no pair across texts
    at = np.flatnonzero(inside)
    yield (((hashes[at] ^ hashes[at - 1]) >> word_shift).astype(np.int32),
           np.searchsorted(at, words.text_words))
    letters = _SPACES[words.data]
    space = letters == 32
    text_bounds = np.append(0, words.text_ends)
    rolling, inner = letters.astype(np.uint32), np.zeros(letters.size, dtype=bool)
    for size in range(2, max(GRAM_SIZES) + 1):
        # Inner letters are all but the first and last of an n-gram.
        rolling = rolling[:-1] * _BASE + letters[size - 1:]
        inner = inner[:-1] | (space[size - 2:-1] if size > 2 else False)
        if size in GRAM_SIZES:
            at = np.flatnonzero(~inner)
            grams = (rolling[at] ^ (rolling[at] >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * size)
            yield (grams >> shift).astype(np.int32), np.searchsorted(at, text_bounds)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its distinct buckets and how often it has them."""
    for batch, texts in text_blocks(batches):
        parts, rows = list(subwords(texts)), []
        for i in range(len(texts)):
            own = np.concatenate([buckets[bounds[i]:bounds[i + 1]] for buckets, bounds in parts])
            rows.append(np.unique(own, return_counts=True))
        buckets, counts = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(buckets, pa.list_(pa.int32())),
             pa.array(counts, pa.list_(pa.int32()))], names=["label", "buckets", "counts"])


def fit(samples: list[tuple[int, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 5,
        rate: float = 0.5, seed: int = 7) -> Classifier:
    """Train on (label, buckets, counts) by stochastic gradient descent, one text at a time.

    Without texts of both classes nothing is learned and every score is one half.
    """
    rng = np.random.default_rng(seed)
    model = Classifier(rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32),
                       np.zeros((size, 2), dtype=np.float32), np.zeros(2, dtype=np.float32))
    samples = [s for s in samples if len(s[1])]
    labels = np.array([label for label, _, _ in samples], dtype=np.int64)
    if len(np.unique(labels)) < 2:
        return model
    steps = epochs * len(samples)
    for step, i in enumerate(np.concatenate([rng.permutation(len(samples)) for _ in range(epochs)])):
        label, buckets, counts = samples[i]
        shares = (counts / (counts.sum() + NEUTRAL)).astype(np.float32)
        hidden = shares @ model.vectors[buckets]
        scores = hidden @ model.output + model.bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[label] -= 1
        error *= np.float32(rate * (1 - step / steps))
        back = model.output @ error
        model.output -= np.outer(hidden, error)
        model.bias -= error
        model.vectors[buckets] -= np.outer(shares * np.float32(len(buckets) ** 0.5), back)
    return model


def train(docs: DataFrame, labels: DataFrame, sample_size: int = 3000) -> Classifier:
    """Fit a classifier on at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are ignored, and a
    document with both counts as 0).  The sample is the same in every run.
    """
    sample = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("label", "text")
            .mapInArrow(_count_batches, "label int, buckets array<int>, counts array<int>").toArrow())
    samples = [(label, buckets.values.to_numpy(), counts.values.to_numpy())
               for label, buckets, counts in zip(rows["label"].to_pylist(), rows["buckets"], rows["counts"])]
    # Spark returns rows in any order; training sees them in a fixed one.
    samples.sort(key=lambda s: (s[0], s[1].size, s[1].tobytes()[:4096]))
    return fit(samples)


def _score_batches(batches: Iterator[pa.RecordBatch],
                   model: Broadcast) -> Iterator[pa.RecordBatch]:
    weights, constant = model.value
    for batch, texts in text_blocks(batches):
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
        for buckets, bounds in subwords(texts):
            running = np.append(0, np.cumsum(weights[buckets], dtype=np.float64))
            sums += running[bounds[1:]] - running[bounds[:-1]]
            counts += np.diff(bounds)
        odds = np.clip(sums / (counts + NEUTRAL) + constant, -500, 500)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))],
                                         names=[*batch.schema.names, "score"])


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score``, the probability of class 1, judged on every whole ``text``.

    A column ``score`` already there is replaced.  Null and empty texts have
    nothing to average and get the constant score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.log_odds())
    docs = docs.drop("score")
    return docs.mapInArrow(partial(_score_batches, model=shared),
                           StructType([*docs.schema.fields, StructField("score", DoubleType())]))
