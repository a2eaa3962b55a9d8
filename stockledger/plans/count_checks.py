"""Finds stock counts that are probably wrong, and movements that explain why counts differ.

Taking the movements since the start off a count leaves its level, which only
changes when goods are lost or found.  A wrong count has a level of its own, while
the counts around it agree.  So the counts of a branch and item are explained at
the least cost: 1 for calling a count wrong, and 1 for each change of level between
counts called right.  Spark sorts and collects each series, of which the calendar
limits the length; the explanation itself is a small dynamic program.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import signed_quantity
from stockledger.plans.stock_flow import KEY, TOTAL, newest_versions


def _cheapest(levels: list) -> list[int]:
    """Per count, the least cost of everything before it if it is right.

    All counts between two right ones are wrong, so a right count ``p`` before ``i``
    adds ``i - p - 1``, and one more if the level changes.
    """
    costs: list[int] = []
    lead = 0  # least (cost - place) of the right counts so far
    lead_at: dict = {}  # the same per level
    for i, level in enumerate(levels):
        costs.append(min(lead + i, lead_at.get(level, lead + 1) + i - 1))
        own = costs[i] - i
        lead, lead_at[level] = min(lead, own), min(lead_at.get(level, own), own)
    return costs


def wrong_counts(levels: list) -> list[tuple[int, int | None]]:
    """Places of the counts that every cheapest explanation calls wrong.

    Each comes with the place of a count at the level it should have, or None
    where cheapest explanations differ in that level.
    """
    n = len(levels)
    before, after = _cheapest(levels), _cheapest(levels[::-1])[::-1]
    least = min(map(sum, zip(before, after)))
    wrong = [i for i in range(n) if before[i] + after[i] > least]
    around: dict[int, set] = {i: set() for i in wrong}
    last_place: dict = {}
    for q, level in enumerate(levels):
        p = last_place.get(level)
        # Right counts next to a wrong one share a level, and nothing between them has it.
        if p is not None and q - p > 1 and before[p] + (q - p - 1) + after[q] == least:
            for i in range(p + 1, q):
                if i in around:
                    around[i].add(p)
        last_place[level] = q
    return [(i, min(places) if len({levels[p] for p in places}) == 1 else None) for i, places in around.items()]


def _explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the wrong counts' places to each series."""
    kind = pa.list_(pa.struct([("place", pa.int32()), ("like", pa.int32())]))
    for batch in batches:
        wrong = [[{"place": i, "like": like} for i, like in wrong_counts(levels)]
                 for levels in batch.column("levels").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(wrong, kind)],
                                         names=[*batch.schema.names, "wrong"])


def suspect_stock_counts(movements: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts that every cheapest explanation calls wrong, with what was counted and what is likely.

    Several counts of one day are the greatest of them.  ``likely`` is null where
    cheapest explanations disagree about the level.
    """
    counted = (counts.where(F.col("on_hand").isNotNull()).groupBy(*KEY, F.col("stock_date").alias("day"))
               .agg(F.max("on_hand").alias("counted")))
    moved = (newest_versions(movements).where(F.col("item_id").isNotNull() & F.col("movement_date").isNotNull())
             .groupBy(*KEY, F.col("movement_date").alias("day")).agg(F.sum(signed_quantity()).alias("quantity")))
    days = (counted.unionByName(moved, allowMissingColumns=True).groupBy(*KEY, "day")
            .agg(F.max("counted").alias("counted"), F.max("quantity").alias("quantity")))
    so_far = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (days.withColumn("total", F.coalesce(F.sum("quantity").over(so_far), F.lit(0)).cast(TOTAL))
              .where(F.col("counted").isNotNull())
              .select(*KEY, F.struct("day", "counted", "total",
                                     (F.col("counted") - F.col("total")).cast(TOTAL).alias("level")).alias("c")))
    series = (levels.groupBy(*KEY).agg(F.sort_array(F.collect_list("c")).alias("counts"))
              .withColumn("levels", F.transform("counts", lambda c: c["level"].cast("string")))
              .where(F.size(F.array_distinct("levels")) > 1))  # all others agree with their movements
    schema = series.schema.simpleString().removeprefix("struct<").removesuffix(">")
    found = series.mapInArrow(_explain_batches, f"{schema},wrong:array<struct<place:int,like:int>>")
    wrong = found.select(*KEY, "counts", F.explode("wrong").alias("w"))
    count, like = F.get("counts", F.col("w.place")), F.get("counts", F.col("w.like"))
    return wrong.select(*KEY, count["day"].alias("stock_date"), count["counted"].alias("counted"),
                        (like["level"] + count["total"]).cast(TOTAL).alias("likely"))


def count_difference_causes(movements: DataFrame, counts: DataFrame) -> DataFrame:
    """Movements that alone explain why a count differs from the one before and what moved since.

    A movement explains the difference if the count is right once one of its rows
    moved its quantity times 1 or -1 (``multiplier``), what an earlier version of the
    movement said (``correction``) or nothing (``not_moved``).  The first of these that
    fits is the cause.  ``explanations`` counts the movements that explain a count.
    """
    counted = (counts.where(F.col("on_hand").isNotNull()).groupBy(*KEY, F.col("stock_date").alias("day"))
               .agg(F.max("on_hand").alias("counted")))
    moved = F.coalesce(signed_quantity(), F.lit(0)).cast(TOTAL)
    newest = (newest_versions(movements).where(F.col("item_id").isNotNull() & F.col("movement_date").isNotNull())
              .select("movement_id", *KEY, F.col("movement_date").alias("day"), "quantity", moved.alias("moved")))
    days = (counted.unionByName(newest.groupBy(*KEY, "day").agg(F.sum("moved").alias("quantity")), True)
            .groupBy(*KEY, "day").agg(F.max("counted").alias("counted"), F.max("quantity").alias("quantity")))
    line = Window.partitionBy(*KEY).orderBy("day")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = (F.col("counted") - F.coalesce(F.sum("quantity").over(so_far), F.lit(0))).cast(TOTAL)
    levels = days.withColumn("level", level)
    # Each day belongs to the next count, and differs from the last count before it.
    before, after = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(0, Window.unboundedFollowing)
    count = F.when(F.col("counted").isNotNull(), F.struct(F.col("day").alias("stock_date"), "level"))
    spans = (levels.select(*KEY, "day", F.last("level", True).over(before).alias("_before"),
                           F.first(count, True).over(after).alias("count"))
             .select(*KEY, "day", "count.stock_date",
                     (F.col("count.level") - F.col("_before")).cast(TOTAL).alias("difference"))
             .where("difference != 0"))
    right = (F.col("moved") + F.col("difference")).cast(TOTAL)
    suspects = newest.join(spans, [*KEY, "day"]).withColumn("right", right)
    versions = movements.groupBy("movement_id", "loaded_at", moved.alias("right")).agg(F.lit(True).alias("said"))
    last = F.max("loaded_at").over(Window.partitionBy("movement_id"))
    earlier = (versions.withColumn("_last", last).where(F.col("loaded_at") < F.col("_last"))
               .select("movement_id", "right", "said").distinct())
    cause = (F.when(F.abs("right") == F.abs("quantity"), 1).when(F.col("said"), 2).when(F.col("right") == 0, 3))
    found = (suspects.join(earlier, ["movement_id", "right"], "left").withColumn("cause", cause)
             .where(F.col("cause").isNotNull())
             .groupBy(*KEY, "stock_date", "movement_id", "difference").agg(F.min("cause").alias("cause")))
    names = F.array(*(F.lit(name) for name in ("multiplier", "correction", "not_moved")))
    return found.select(*KEY, "stock_date", "movement_id", "difference", F.element_at(names, F.col("cause")).alias("cause"),
                        F.count(F.lit(1)).over(Window.partitionBy(*KEY, "stock_date")).alias("explanations"))
