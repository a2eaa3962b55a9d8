"""Near duplicates by 64-bit SimHash fingerprints of word shingles.

A fingerprint is eight bytes.  Two that differ in at most three bits agree in at
least five bytes at the same positions.  An inverted index over positional bytes
finds them: it has one list for each of 14 choices of four positions and the bytes
there.  The choices are such that any five positions contain one of them, so a pair
that is close enough always meets in a list.  There its equal bytes are tallied, and
only pairs that reach the guaranteed number have their bits compared.

Fingerprints enter the index once however many documents share them, and a list
returns a spanning tree of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.text_blocks import text_blocks
from stockledger.operators.graph import connected_components
from stockledger.session import ensure_checkpoint_dir

#: All sets of four of the eight positions whose numbers cancel out under exclusive or.  Whatever
#: three positions are left out, exactly one of the sets avoids them.
POSITIONS = [kept for kept in combinations(range(8), 4) if not reduce(xor, kept)]
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, ASCII letters lower-cased, repeats counted.

    A shorter text is one shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total = len(words) - width + 1
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), dtype="<u8", count=total)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, total, _SHINGLES_AT_ONCE):
        part = hashes[i:i + _SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch],
                         shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches):
        values = [fingerprint(text, shingle_words) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(values, dtype=np.uint64).view(np.int64))],
            names=["doc_id", "fingerprint"])


def _spanning_links(values: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close within each list; ``ends`` has the end of each value's list.

    Values are compared with the next one in their list, then the one after, and so
    on.  Pairs already connected are passed over, and so are lists in one piece.
    """
    root, found = np.arange(values.size), []
    _, number = np.unique(ends, return_inverse=True)
    pieces = np.bincount(number)
    gap, left = 0, np.arange(values.size)
    while True:
        gap += 1
        left = left[(left + gap < ends[left]) & (pieces[number[left]] > 1)]
        if not left.size:
            break
        at = left[root[left] != root[left + gap]]
        differing = values[at] ^ values[at + gap]
        tally = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        at, differing = (x[tally >= 8 - max_bits] for x in (at, differing))
        at = at[np.bitwise_count(differing) <= max_bits]
        for a in at.tolist():
            x, y = a, a + gap
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                pieces[number[a]] -= 1
                found.append((a, a + gap))
        while at.size and (root[root] != root).any():
            root = root[root]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return values[pairs[:, 0]], values[pairs[:, 1]]


def _index_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each list of the index; rows arrive sorted by list and fingerprint."""
    held = [np.empty(0, dtype=np.int64)] * 3

    def links(choice: np.ndarray, key: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.concatenate(([True], (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])))
        starts = np.append(np.flatnonzero(new), value.size)
        ends = np.repeat(starts[1:], np.diff(starts))
        a, b = (side.view(np.int64) for side in _spanning_links(value.view(np.uint64), ends, max_bits))
        if a.size:
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["src", "dst"])

    for batch in batches:
        rows = [np.concatenate((old, new.to_numpy(zero_copy_only=False).astype(np.int64)))
                for old, new in zip(held, batch.columns)]
        if not rows[0].size:
            continue
        last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        cut = int(np.argmax(last))  # the last list may go on in the next batch
        held = [column[cut:] for column in rows]
        if cut:
            yield from links(*(column[:cut] for column in rows))
    if held[0].size:
        yield from links(*held)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` (0 to 3) or fewer bits.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest doc_id reachable over any number of links.  Null, empty and blank
    texts have fingerprint zero and are linked like any other.  A row without
    doc_id takes part in links; a group of only such rows has a null component_id.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    ensure_checkpoint_dir(docs.sparkSession)
    prints = (docs.select("doc_id", "text")
              .mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words),
                          "doc_id long, fingerprint long").checkpoint(eager=True))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    masks = [int.from_bytes(bytes(255 * (p in kept) for p in range(8)), "little", signed=True)
             for kept in POSITIONS]
    index = distinct.select(
        F.posexplode(F.transform(F.array(*(F.lit(m).cast("long") for m in masks)),
                                 lambda m: m.bitwiseAND(F.col("fingerprint")))).alias("choice", "key"),
        "fingerprint")
    links = (index.repartition("choice", "key").sortWithinPartitions("choice", "key", "fingerprint")
             .mapInArrow(partial(_index_links, max_bits=max_bits), "src long, dst long"))
    labels = connected_components(distinct.select(F.col("fingerprint").alias("id")), links)
    labelled = distinct.join(labels.withColumnRenamed("id", "fingerprint"), "fingerprint")
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
