"""Removal of word sequences that already occurred earlier in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  Spark
brings equal hashes together and all occurrences but the first are reported;
the windows reported for a row merge into maximal intervals of words to remove.
Rows are told apart by a key of their own; doc_id only decides which is earlier.

What crosses the network is kept small.  A task first settles the repeats
inside its own block of texts, so that however often a passage occurs, each
block sends one entry for it.  Entries travel packed, one row per block and
bucket, at seven to eight bytes a window: the bucket is chosen by a short word
sequence inside the window, which its neighbours mostly share, so their places
compress to almost nothing.  There is a bucket for each ``bucket_bytes`` of text.
All windows around a frequent phrase share a bucket, so entries are counted first
and a bucket with too many is split by the hash of the whole window.  Only equal
windows, one entry a block, always stay together.

Hashes keep 56 bits and the bucket: in a corpus of n windows and b buckets about
n * n / (b * 2^57) pairs of different windows are taken for equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockledger.llm.row_keys import ROW_KEY, with_row_keys
from stockledger.llm.text_blocks import Words, mix, text_blocks

_BLOCK = 4 << 20
#: Words of the short sequences that choose a window's bucket.
_ANCHOR_WORDS = 4
#: Bytes of text for each entry that a bucket may hold.
_ENTRY_BYTES = 4
_LAST_ID = (1 << 63) - 1
_BASE = np.uint64(0xD6E8FEB86659FD93)
_RUNS = f"{ROW_KEY} long, starts array<int>, sizes array<int>"
_PACKED = ("bucket int, entries int, hashes binary, id_steps binary, row_steps binary, "
           f"place_steps binary, {_RUNS}")


def _pack(values: np.ndarray) -> bytes:
    """Steps between neighbouring values, compressed."""
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, entries: int, kind: type) -> np.ndarray:
    size = entries * np.dtype(kind).itemsize
    steps = np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), dtype=kind)
    return np.cumsum(steps, dtype=kind)


def _runs(rows: np.ndarray, places: np.ndarray) -> list[pa.Array]:
    """Per row, the runs of consecutive window places, in any order given."""
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    if not rows.size:
        return [pa.array([], t) for t in (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))]
    new_row = np.concatenate(([True], rows[1:] != rows[:-1]))
    heads = np.flatnonzero(new_row | np.concatenate(([True], places[1:] != places[:-1] + 1)))
    sizes = np.diff(np.append(heads, rows.size)).astype(np.int32)
    offsets = pa.array(np.append(np.flatnonzero(new_row[heads]), heads.size).astype(np.int32))
    return [pa.array(rows[new_row]), pa.ListArray.from_arrays(offsets, pa.array(places[heads])),
            pa.ListArray.from_arrays(offsets, pa.array(sizes))]


def _later(hashes: np.ndarray, ids: np.ndarray, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which entries have an equal hash at a smaller (id, row, place)."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
    shared = shared[np.lexsort((places[shared], rows[shared], ids[shared], hashes[shared]))]
    out = np.zeros(hashes.size, dtype=bool)
    if shared.size:
        new = np.concatenate(([True], hashes[shared[1:]] != hashes[shared[:-1]]))
        out[shared] = ~new
    return out


def _rolling(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every sequence of ``size`` words."""
    count = max(0, word_hashes.size - size + 1)
    rolling = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        rolling = rolling * _BASE + word_hashes[i:i + count]
    return mix(rolling)


def _anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of a short word sequence in each window.

    Equal windows have equal anchors, and neighbouring windows mostly share one.
    """
    size = min(_ANCHOR_WORDS, window)
    smallest, covered, wanted = _rolling(word_hashes, size), 1, window - size + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    return mix(smallest)


def _block_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Each block's windows: hashes, anchors, ids, rows, places, and which repeat another of the block."""
    for batch, texts in text_blocks(batches, _BLOCK):
        words = Words(texts)
        word_hashes = words.hashes()
        count = word_hashes.size - window + 1
        if count <= 0:
            continue
        text = np.repeat(np.arange(len(texts)), np.diff(words.text_words))
        at = np.flatnonzero(text[:count] == text[window - 1:])
        hashes = _rolling(word_hashes, window)[at]
        ids, rows = (batch.column(name).to_numpy()[text[at]] for name in ("doc_id", ROW_KEY))
        places = (at - words.text_words[text[at]]).astype(np.int32)
        yield hashes, _anchors(word_hashes, window)[at], ids, rows, places, _later(hashes, ids, rows, places)


def _share(hashes: np.ndarray, parts: int | np.ndarray) -> np.ndarray:
    """Deal hashes out over ``parts`` by their upper half."""
    upper = hashes >> np.uint64(32)
    return ((upper * np.asarray(parts, dtype=np.uint64)) >> np.uint64(32)).astype(np.int64)


def _bucket_sizes(batches: Iterator[pa.RecordBatch], window: int,
                  buckets: int) -> Iterator[pa.RecordBatch]:
    for _, anchors, *_, repeated in _block_windows(batches, window):
        bucket, entries = np.unique(_share(anchors[~repeated], buckets), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(entries)], names=["bucket", "entries"])


def _bucket_parts(docs: DataFrame, window: int, buckets: int, most: int) -> np.ndarray:
    """Into how many parts each bucket is split to hold about ``most`` entries in each."""
    large = (docs.mapInArrow(partial(_bucket_sizes, window=window, buckets=buckets),
                             "bucket long, entries long")
             .groupBy("bucket").agg(F.sum("entries").alias("entries"))
             .where(F.col("entries") > most).toArrow())
    parts = np.ones(buckets, dtype=np.int64)
    parts[large["bucket"].to_numpy()] = -(-large["entries"].to_numpy() // most)
    return parts


def _window_entries(batches: Iterator[pa.RecordBatch], window: int,
                    bucket_parts: Broadcast) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _PACKED.split(", ")]
    parts = bucket_parts.value
    ends = np.cumsum(parts)
    for hashes, anchors, ids, keys, places, repeated in _block_windows(batches, window):
        runs = _runs(keys[repeated], places[repeated])
        if len(runs[0]):
            home = pa.array((runs[0].to_numpy() % ends[-1]).astype(np.int32))
            empty = [pa.nulls(len(home), t) for t in (pa.int32(), *[pa.binary()] * 4)]
            yield pa.RecordBatch.from_arrays([home, *empty, *runs], names=names)
        keep = np.flatnonzero(~repeated)
        bucket = _share(anchors[keep], parts.size)
        bucket = (ends[bucket] - 1 - _share(hashes[keep], parts[bucket])).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        keep, bucket = keep[order], bucket[order]
        rows = []
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        for part in np.split(keep, starts[1:]) if keep.size else []:
            low = hashes[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
            rows.append((part.size, low.tobytes(), _pack(ids[part]), _pack(keys[part]), _pack(places[part])))
        sizes, *packed = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[starts]), pa.array(sizes, pa.int32()),
             *(pa.array(column, pa.binary()) for column in packed),
             *(pa.nulls(len(rows), t) for t in (pa.int64(), *[pa.list_(pa.int32())] * 2))],
            names=names)


def _bucket_repeats(table: pa.Table) -> pa.Table:
    """Windows of one bucket that start earlier elsewhere, as runs, and those found before."""
    known = table.filter(table[ROW_KEY].is_valid()).select([ROW_KEY, "starts", "sizes"])
    packed = table.filter(table["hashes"].is_valid()).select(
        ["entries", "hashes", "id_steps", "row_steps", "place_steps"])
    if not packed.num_rows:
        return known
    columns = [column.to_pylist() for column in packed.columns]
    low = np.frombuffer(b"".join(columns[1]), dtype=np.uint8).reshape(-1, 7)
    hashes = np.zeros((len(low), 8), dtype=np.uint8)
    hashes[:, :7] = low
    hashes = hashes.view("<u8").ravel()
    ids, rows, places = (np.concatenate([_unpack(x, n, kind) for n, x in zip(columns[0], column)])
                         for column, kind in zip(columns[2:], (np.int64, np.int64, np.int32)))
    later = _later(hashes, ids, rows, places)
    found = pa.table(_runs(rows[later], places[later]), names=known.column_names)
    return pa.concat_tables([known.cast(found.schema), found])


def _cut(text: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without the words marked as gone and the white space after them."""
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    cuts = [0, *np.append(starts, len(text))[edges].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _cut_batches(batches: Iterator[pa.RecordBatch], window: int,
                 single_spaced: bool) -> Iterator[pa.RecordBatch]:
    for batch, block in text_blocks(batches):
        run_starts, run_sizes = batch.column("_starts"), batch.column("_sizes")
        words, rows = Words(block), []
        for i, text in enumerate(block):
            a, b = words.text_words[i:i + 2]
            gone = np.zeros(b - a, dtype=bool)
            if run_starts[i].is_valid:
                starts = run_starts[i].values.to_numpy()
                ends = starts + run_sizes[i].values.to_numpy() + window - 1
                steps = np.zeros(b - a + 1, dtype=np.int64)
                np.add.at(steps, np.minimum(starts, b - a), 1)
                np.add.at(steps, np.minimum(ends, b - a), -1)
                gone = np.cumsum(steps)[:-1] > 0
                text = _cut(text, words.starts[a:b] - (words.text_ends[i] - len(text) - 1), gone)
            spans = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            rows.append((b" ".join(text.split()) if single_spaced else text,
                         int(b - a), int(gone.sum()), spans.tolist()))
        texts, n_words, n_removed, spans = zip(*rows)
        columns = {name: batch.column(name) for name in batch.schema.names[:-2]} | {
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.list_(pa.int32())))}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def repeated_windows(docs: DataFrame, window: int = 20, bucket_bytes: int = 8 << 20) -> DataFrame:
    """Places of all windows that start earlier in the corpus, as runs per row.

    Takes rows with keys and returns the key, ``starts`` and ``sizes``: a run of
    ``sizes[i]`` consecutive windows begins at word ``starts[i]``.  A missing
    doc_id counts as the largest id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"), ROW_KEY, "text")
    parts = _bucket_parts(docs, window, size // bucket_bytes + 1, most=bucket_bytes // _ENTRY_BYTES)
    entries = docs.mapInArrow(
        partial(_window_entries, window=window, bucket_parts=docs.sparkSession.sparkContext.broadcast(parts)),
        _PACKED)
    found = entries.groupBy("bucket").applyInArrow(_bucket_repeats, _RUNS)
    return found.groupBy(ROW_KEY).agg(F.flatten(F.collect_list("starts")).alias("starts"),
                                       F.flatten(F.collect_list("sizes")).alias("sizes"))


def remove_repeats(docs: DataFrame, window: int = 20, single_spaced: bool = False,
                   bucket_bytes: int = 8 << 20) -> DataFrame:
    """Cut every word covered by a window of words that starts earlier in the corpus.

    Earlier means in a row with a smaller ``doc_id``, or before it in the same
    row.  Rows without doc_id come last; rows that share one, or have none, follow
    each other in the order they are read.  Windows are judged on the texts as given.  Returns the rows
    of ``docs`` with what is left of ``text``, its white space as it was or as
    single spaces, and with ``n_words``, ``n_removed`` and ``removed`` (intervals
    of word numbers, end exclusive), which replace columns of the same name.
    Null texts have no words and become empty.
    """
    docs = docs.drop("n_words", "n_removed", "removed")
    rows = with_row_keys(docs)
    runs = repeated_windows(rows, window, bucket_bytes).select(
        ROW_KEY, F.col("starts").alias("_starts"), F.col("sizes").alias("_sizes"))
    added = "n_words long, n_removed long, removed array<array<int>>"
    return (rows.join(runs, ROW_KEY, "left").drop(ROW_KEY)
            .mapInArrow(partial(_cut_batches, window=window, single_spaced=single_spaced),
                        StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])))
