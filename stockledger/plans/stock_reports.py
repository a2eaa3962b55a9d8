"""Reports over stock counts, alone or against movements.

Counts are first reduced to one value per (item, branch, date); per-key
windows then run over count dates, bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import parse_day, signed_quantity
from stockledger.plans.movement_reports import TOTAL, movement_dedup

KEY = ["item_id", "branch"]


def count_values(counts: DataFrame) -> DataFrame:
    """Greatest non-null count per item, branch and date; dates with only nulls are skipped."""
    return (counts.groupBy("item_id", "branch", "stock_date")
            .agg(F.max("on_hand").alias("on_hand"))
            .where(F.col("on_hand").isNotNull()))


def _last_count_date(counts: DataFrame, t: dt.date) -> DataFrame:
    """Per item and branch, the latest count date not after ``t`` with its values' range.

    Both aggregates combine map-side (min, max and max_by are mergeable), so
    copies of a count and long count histories shrink before each shuffle.
    """
    per_date = (counts.where(F.col("stock_date") <= F.lit(t))
                .groupBy("item_id", "branch", "stock_date")
                .agg(F.min("on_hand").alias("lo"), F.max("on_hand").alias("hi")))
    return (per_date.groupBy(*KEY)
            .agg(F.max_by(F.struct("stock_date", "lo", "hi"), F.col("stock_date")).alias("c"))
            .select(*KEY, "c.stock_date", "c.lo", "c.hi"))


def current_stock_position(counts: DataFrame, day: str | dt.date = "2025-06-30") -> DataFrame:
    """Latest counted stock per item and branch, flagging disagreeing recounts."""
    last = _last_count_date(counts, parse_day(day))
    conflicting = F.coalesce(F.col("lo") != F.col("hi"), F.lit(False))
    return last.select("item_id", "branch", "stock_date",
                       F.when(conflicting, F.lit(None)).otherwise(F.col("lo"))
                       .cast("decimal(15,3)").alias("on_hand"),
                       conflicting.alias("conflicting"))


def negative_stock_counts(counts: DataFrame) -> DataFrame:
    """Distinct negative counts with the number of identical copies."""
    return (counts.where(F.col("on_hand") < 0)
            .groupBy("item_id", "branch", "stock_date", "on_hand")
            .agg(F.count(F.lit(1)).alias("copies")))


def stock_count_reconciliation(movements: DataFrame, counts: DataFrame) -> DataFrame:
    """Each count against the previous count plus the movements in between.

    Count dates and deduplicated movement days of one item and branch are
    sorted together once.  A running sum of movements taken at each count date
    gives, by difference with the previous count date, the net movement after
    that count and up to this one.
    """
    moves = (movement_dedup(movements)
             .where(F.col("item_id").isNotNull() & F.col("movement_date").isNotNull())
             .groupBy("item_id", "branch", F.col("movement_date").alias("d"))
             .agg(F.sum(signed_quantity()).alias("qty")))
    cvals = count_values(counts).select(*KEY, F.col("stock_date").alias("d"), "on_hand")
    events = (moves.withColumn("kind", F.lit(0))
              .unionByName(cvals.withColumn("kind", F.lit(1)), allowMissingColumns=True))
    upto = Window.partitionBy(*KEY).orderBy("d", "kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn(
        "cum", F.coalesce(F.sum("qty").over(upto), F.lit(0)).cast(TOTAL))
    at_counts = running.where(F.col("kind") == 1)
    prev = Window.partitionBy(*KEY).orderBy("d")
    with_prev = at_counts.select(
        *KEY, F.col("d").alias("stock_date"), F.col("on_hand").alias("counted"),
        F.lag("d").over(prev).alias("prev_date"),
        F.lag("on_hand").over(prev).alias("prev_counted"),
        (F.col("cum") - F.lag("cum").over(prev)).cast(TOTAL).alias("moved"))
    expected = (F.col("prev_counted") + F.col("moved")).cast(TOTAL)
    return (with_prev.where(F.col("prev_date").isNotNull())
            .select(*KEY, "stock_date", "prev_date", "prev_counted", "moved", "counted",
                    expected.alias("expected"),
                    (F.col("counted") - expected).cast(TOTAL).alias("difference")))


def dead_stock_items(movements: DataFrame, counts: DataFrame, day: str | dt.date = "2025-06-30",
                     window_days: int = 90) -> DataFrame:
    """Items with stock on hand in a branch but no movement there in the last ``window_days``."""
    t = parse_day(day)
    first_recent = t - dt.timedelta(days=window_days - 1)
    last = _last_count_date(counts, t).select(
        *KEY, F.col("stock_date").alias("last_count_date"), F.col("hi").alias("on_hand"))
    moved = (movements.where(F.col("item_id").isNotNull() & (F.col("movement_date") <= F.lit(t)))
             .groupBy(*KEY)
             .agg(F.max("movement_date").alias("last_movement_date")))
    joined = last.where(F.col("on_hand") > 0).join(moved, KEY, "left")
    recent = F.col("last_movement_date") >= F.lit(first_recent)
    return (joined.where(~F.coalesce(recent, F.lit(False)))
            .select(*KEY, "last_count_date", "on_hand", "last_movement_date"))
