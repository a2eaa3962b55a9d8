"""Texts of an Arrow batch as byte blocks, and their words as numpy arrays.

A block joins whole texts with line breaks, so one numpy call works on
thousands of words at once while memory stays bounded by the block size and
the longest single text.  Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``limit`` bytes in ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // limit)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if a < b:
                yield batch.slice(a, b - a)


def text_blocks(batches: Iterator[pa.RecordBatch],
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into slices with about ``limit`` bytes in column ``text``.

    Yields each slice and its texts as UTF-8; a null text is empty.
    """
    for part in blocks(batches, "text", limit):
        yield part, [t or b"" for t in part.column("text").cast(pa.large_binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every result bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """Word boundaries and 64-bit word hashes of a block of texts."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_ends = np.cumsum(lengths + 1)
        inside = np.concatenate(([False], ~_SPACE[self.data]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        # Words of text i are those numbered text_words[i] to text_words[i + 1].
        self.text_words = np.concatenate(([0], np.searchsorted(self.starts, self.text_ends)))

    def hashes(self) -> np.ndarray:
        """A polynomial hash of each word's bytes, mixed."""
        out = np.empty(self.starts.size, dtype=np.uint64)
        lengths = self.ends - self.starts
        # A few words at a time keep the 8-byte values per byte of text small.
        cuts = np.searchsorted(self.starts, np.arange(0, self.data.size, BLOCK_BYTES))
        for a, b in zip(cuts, [*cuts[1:], self.starts.size]):
            if a == b:
                continue
            size = lengths[a:b]
            heads = np.cumsum(size) - size
            within = np.arange(int(size.sum())) - np.repeat(heads, size)
            powers = np.multiply.accumulate(np.full(int(size.max()), _BASE))
            letters = self.data[within + np.repeat(self.starts[a:b], size)]
            out[a:b] = np.add.reduceat((letters + np.uint64(1)) * powers[within], heads)
        return mix(out)
