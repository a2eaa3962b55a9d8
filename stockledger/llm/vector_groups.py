"""Near-duplicate vectors as an exact metric range join.

On unit vectors a cosine threshold is a distance r.  Pivots split the vectors
into cells by nearest pivot.  Members of a cell lie on its side of the plane midway
between its pivot and that of x, so by the triangle inequality x only has members of
the cell within r if the plane is no further than r.  It visits just those cells, and
each cell finds all neighbours of its members by itself.  Equal vectors enter once with their
number.  A task compares one tile, a part of a cell's members with a block of its
visitors, so its memory does not grow with the input.  A tile returns counts and
a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.vectors import is_comparable, matrix
from stockledger.operators.graph import connected_components
from stockledger.session import ensure_checkpoint_dir

_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 128, 1 << 16
_SLACK = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _visits(batches: Iterator[pa.RecordBatch], pivots: Broadcast,
            radius: float) -> Iterator[pa.RecordBatch]:
    """Each vector with its home cell and every cell it has to visit."""
    for batch in batches:
        if not batch.num_rows:
            continue
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            part = batch.take(pa.array(rows))
            centres = pivots.value.get(int(width), np.ones((1, width)) / sqrt(width))
            cosines = _unit(matrix(part.column("vector"))) @ centres.T
            distances = np.sqrt(np.maximum(0, 2 - 2 * cosines))
            home = distances.argmin(axis=1)
            between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
            nearest = distances.min(axis=1)[:, None]
            # The plane's distance is (distances ** 2 - nearest ** 2) / (2 * between).
            at, cell = np.nonzero(distances ** 2 - nearest ** 2 <= 2 * radius * between + _SLACK)
            visits = part.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [*visits.columns, pa.array(cell), pa.array(cell == home[at])],
                names=[*visits.schema.names, "cell", "is_home"])


def _tile_links(members: pa.Table, visitors: pa.Table, threshold: float) -> pa.Table:
    """Links of each member, and links that connect what the tile connects."""
    schema = pa.schema([("id", pa.int64()), ("n_links", pa.int64()), ("other", pa.int64())])
    if not members.num_rows or not visitors.num_rows:
        return schema.empty_table()
    own, others = (_unit(matrix(side["vector"])) for side in (members, visitors))
    own_ids, ids = members["id"].to_numpy(), visitors["id"].to_numpy()
    copies = visitors["copies"].to_numpy()
    narrow = others.astype(np.float32).T
    links, groups = np.zeros(len(own), dtype=np.int64), np.arange(len(others))
    tree: list[tuple[int, None, int]] = []
    for a in range(0, len(own), _ROWS_AT_ONCE):
        near = own[a:a + _ROWS_AT_ONCE].astype(np.float32) @ narrow >= threshold - _SLACK
        rows, columns = np.nonzero(near)
        rows += a
        sure = [(own[rows[b:b + _PAIRS_AT_ONCE]] * others[columns[b:b + _PAIRS_AT_ONCE]]).sum(axis=1)
                >= threshold for b in range(0, rows.size, _PAIRS_AT_ONCE)]
        keep = np.concatenate([*sure, np.empty(0, dtype=bool)]) & (own_ids[rows] != ids[columns])
        rows, columns = rows[keep], columns[keep]
        np.add.at(links, rows, copies[columns])
        for row in np.unique(rows):
            linked = columns[rows == row]
            found, first = np.unique(groups[linked], return_index=True)
            tree += [(int(own_ids[row]), None, int(ids[i])) for i in linked[first]]
            if found.size > 1:
                groups[np.isin(groups, found)] = found[0]
    counts = pa.table([members["id"], pa.array(links), pa.nulls(len(own), pa.int64())], schema=schema)
    if not tree:
        return counts
    return pa.concat_tables([counts, pa.table([pa.array(c, pa.int64()) for c in zip(*tree)],
                                              schema=schema)])


def _tiles(visits: DataFrame, part_rows: int, block_values: int) -> tuple[DataFrame, DataFrame]:
    """Members and visitors of every cell, each part of the one with each block of the other.

    A part has about ``part_rows`` members, a block about ``block_values`` vector components.
    """
    sizes = F.broadcast(visits.groupBy("width", "cell").agg(
        F.ceil(F.count_if("is_home") / part_rows).alias("parts"),
        F.ceil(F.count(F.lit(1)) * F.col("width") / block_values).alias("blocks")))
    dealt = visits.join(sizes.where("parts > 0"), ["width", "cell"])

    def one(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    members = dealt.where("is_home").withColumn("part", one("parts")).withColumn("block", each("blocks"))
    visitors = dealt.withColumn("block", one("blocks")).withColumn("part", each("parts"))
    return members, visitors.toDF(*visitors.columns)  # columns of its own for a grouping of both


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, part_rows: int = 8192,
                           block_values: int = 1 << 21) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and label their components.

    Reads ``vec_id`` and ``embedding``.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id``,
    the smallest vec_id reachable.  Vectors that are null, zero or hold null or
    non-finite components link with nothing, nor do rows without vec_id or
    vectors of different lengths with each other.  Repeated rows, and rows that share
    a vec_id, count each by itself.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    usable = rows.where(is_comparable(F.col("vector")) & F.col("vec_id").isNotNull())
    # A vector has a key of its own, as different ones may share a vec_id.
    distinct = (usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("width", F.size("vector"))
                .withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True))
    # Pivots and cells both grow with the square root of the input.
    centres = {}
    for width, count in distinct.groupBy("width").count().collect():
        chosen = (distinct.where(F.col("width") == width).orderBy(F.xxhash64("vector"), "vector")
                  .limit(ceil(sqrt(count) / 16)).select("vector").toArrow())
        centres[width] = _unit(matrix(chosen["vector"]))
    radius = sqrt(2 - 2 * threshold)
    visits = distinct.select("vector", "id", "copies", "width").mapInArrow(
        partial(_visits, pivots=spark.sparkContext.broadcast(centres), radius=radius),
        "vector array<float>, id long, copies long, width int, cell long, is_home boolean"
        if dict(distinct.dtypes)["vector"] == "array<float>" else
        "vector array<double>, id long, copies long, width int, cell long, is_home boolean")
    members, visitors = _tiles(visits, part_rows, block_values)
    keys = ["width", "cell", "part", "block"]
    found = members.groupBy(*keys).cogroup(visitors.groupBy(*keys)).applyInArrow(
        lambda own, others: _tile_links(own, others, threshold),
        "id long, n_links long, other long").checkpoint(eager=True)
    labels = connected_components(distinct.select("id"), found.where("other is not null")
                                  .select(F.col("id").alias("src"), F.col("other").alias("dst")))
    counts = found.where("other is null").groupBy("id").agg(F.sum("n_links").alias("n_links"))
    labelled = distinct.join(labels, "id")
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = (labelled.join(firsts, "component").join(counts, "id")
              .select(F.col("vector").alias("_vector"), "component_id", "n_links", "copies"))
    linked = F.col("vec_id").isNotNull() & F.col("component_id").isNotNull()
    return (rows.join(groups, rows["vector"] == groups["_vector"], "left")
            .select("vec_id",
                    F.when(linked, F.col("n_links") + F.col("copies") - 1).otherwise(0).alias("n_links"),
                    F.when(linked, F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id")))
