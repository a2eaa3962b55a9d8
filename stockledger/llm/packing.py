"""Packing of tokenised documents into as few fixed-length sequences as possible.

Which lengths share a sequence depends only on how many pieces there are of each
length, so the plan is made from that histogram, which never has more rows than
a sequence has tokens.  Gaps are closed by exact complements: one, two or three
available lengths that sum to the gap.  Where none fit exactly the largest
fitting length is taken and the search goes on with the smaller gap.  Every
combination is used as often as its lengths last.  Spark then numbers the pieces
of each length and looks up their places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.encoding import word_encoder
from stockledger.llm.text_blocks import text_blocks
from stockledger.session import ensure_checkpoint_dir

_BLOCK = 4 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _piece_batches(batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int,
                   end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(definition.value)
    end = np.array([end_id], dtype="<u4")
    for batch, texts in text_blocks(batches, _BLOCK):
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
            ids = np.concatenate((ids, end))
            rows += [(doc_id, piece, start, min(capacity, ids.size - start),
                      ids[start:start + capacity].tobytes())
                     for piece, start in enumerate(range(0, ids.size, capacity))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
            names=["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """Token ids of each text and an end id, cut into pieces of at most ``capacity``.

    Reads ``doc_id`` and ``text``; a null text is empty and gives the end id
    alone.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_piece_batches, definition=definition, capacity=capacity, end_id=end_id), _PIECES)


def _pair(gap: int, free: np.ndarray) -> tuple[int, ...]:
    """Two available lengths that sum to ``gap``, the most plentiful ones."""
    low = np.arange(max(1, gap - free.size + 1), gap // 2 + 1)
    if not low.size:
        return ()
    copies = np.minimum(free[low], free[gap - low])
    if gap % 2 == 0:
        copies[-1] = free[gap // 2] // 2
    best = int(copies.argmax())
    return (gap - int(low[best]), int(low[best])) if copies[best] > 0 else ()


def _complement(gap: int, free: np.ndarray, largest: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap``, or nothing."""
    if gap <= largest and free[gap]:
        return (gap,)
    if gap <= 2 * largest and (pair := _pair(gap, free)):
        return pair
    if gap <= 3 * largest:
        # The largest of three is at least a third of the gap.
        sizes = np.flatnonzero(free[:min(gap - 1, largest + 1)])
        for size in sizes[sizes >= -(-gap // 3)][::-1].tolist():
            free[size] -= 1
            pair = _pair(gap - size, free)
            free[size] += 1
            if pair:
                return (size, *pair)
    return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each.

    ``counts[n]`` is the number of pieces of length n; the last index is the capacity.
    """
    left, capacity, plan = counts.astype(np.int64), counts.size - 1, []
    for size in range(capacity, 0, -1):
        while left[size]:
            chosen, gap, free = [size], capacity - size, left.copy()
            free[size] -= 1
            largest = size
            while gap:
                while largest and not (free[largest] and largest <= gap):
                    if free[largest]:
                        break
                    largest -= 1
                if not largest:
                    break
                more = _complement(gap, free, largest)
                if not more:
                    fitting = np.flatnonzero(free[:gap + 1])
                    if not fitting.size:
                        break
                    more = (int(fitting[-1]),)
                for length in more:
                    free[length] -= 1
                    gap -= length
                chosen += more
            uses = Counter(chosen)
            copies = min(int(left[length]) // n for length, n in uses.items())
            for length, n in uses.items():
                left[length] -= copies * n
            plan.append((tuple(chosen), copies))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> np.ndarray:
    """Rows of (length, first rank, uses in a sequence, first sequence, offset), sorted."""
    used, rows, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
    for lengths, copies in plan:
        offset = 0
        for length, uses in sorted(Counter(lengths).items(), reverse=True):
            rows.append((length, used[length], uses, sequence, offset))
            used[length] += copies * uses
            offset += length * uses
        sequence += copies
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _placed_batches(batches: Iterator[pa.RecordBatch], places: Broadcast) -> Iterator[pa.RecordBatch]:
    length, first, uses, sequence, offset = places.value.T
    heads = np.searchsorted(length, np.arange(length[-1] + 2 if length.size else 1))
    for batch in batches:
        sizes, ranks = (batch.column(name).to_numpy() for name in ("length", "_rank"))
        at = np.empty(sizes.size, dtype=np.int64)
        for size in np.unique(sizes):
            rows = sizes == size
            a, b = heads[size], heads[size + 1]
            at[rows] = a + np.searchsorted(first[a:b], ranks[rows], side="right") - 1
        turn, slot = np.divmod(ranks - first[at], uses[at])
        columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "_rank"]
        names = [name for name in batch.schema.names if name != "_rank"]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(sequence[at] + turn), pa.array(offset[at] + slot * sizes)],
            names=[*names, "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``, gapless from 0.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; its other columns
    are kept, but for earlier places under the same names.  Equal lengths are
    interchangeable: they take their places in the order in which the rows were
    first written, which a repeated task finds again.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    ensure_checkpoint_dir(spark)
    held = (pieces.withColumn("_part", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True))
    per_part = held.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts), capacity))
    # Ranks within a length: those in earlier partitions, then those in the same one.
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("_part", "length",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part", "length").orderBy("_row")
    ranked = (held.withColumn("_place", F.row_number().over(within) - 1)
              .join(starts, ["_part", "length"])
              .select(*pieces.columns, (F.col("_start") + F.col("_place")).alias("_rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(partial(_placed_batches, places=places),
                             f"{schema}, sequence_id long, offset long")
