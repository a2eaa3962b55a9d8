"""Reports over the effective-dated cost history.

The previous cost of a revision always comes from the whole history
(:func:`stockledger.plans.blocks.previous_cost`).  Orderings within a barcode
are split by day or by blocks of revision ids, so a barcode holding a large
share of the revisions is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import parse_day
from stockledger.plans.blocks import latest_cost_revision, previous_cost
from stockledger.sources.delimited import cost_feed_rows


def negative_margin_revisions(costs: DataFrame) -> DataFrame:
    """Revisions whose retail or wholesale price lies below cost."""
    below = ((F.col("retail_price").isNotNull() & (F.col("retail_price") < F.col("cost")))
             | (F.col("wholesale_price").isNotNull() & (F.col("wholesale_price") < F.col("cost"))))
    return (costs.where(F.col("cost").isNotNull() & below)
            .select("cost_id", "barcode", "effective_date", "cost",
                    (F.col("retail_price") - F.col("cost")).alias("retail_margin"),
                    (F.col("wholesale_price") - F.col("cost")).alias("wholesale_margin")))


def cost_revision_frequency(costs: DataFrame) -> DataFrame:
    """Revisions, revision days and real cost changes per barcode and month."""
    changed = (F.col("cost").isNotNull() & F.col("prev_cost").isNotNull()
               & (F.col("cost") != F.col("prev_cost")))
    return (previous_cost(costs).where(F.col("barcode").isNotNull())
            .groupBy("barcode", F.trunc("effective_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.countDistinct("effective_date").alias("revision_days"),
                 F.count(F.when(changed, 1)).alias("cost_changes")))


def cost_validity_intervals(costs: DataFrame) -> DataFrame:
    """Validity interval of each barcode's latest revision per effective date."""
    latest = latest_cost_revision(costs).where(F.col("barcode").isNotNull())
    nxt = F.lead("effective_date").over(Window.partitionBy("barcode").orderBy("effective_date"))
    return latest.select("barcode", F.col("effective_date").alias("valid_from"),
                         F.date_sub(nxt, 1).alias("valid_to"), "cost_id", "cost",
                         "wholesale_price", "retail_price")


def price_list_asof(costs: DataFrame, day: str | dt.date = "2025-06-30") -> DataFrame:
    """Cost and prices in force per barcode on ``day``.

    The winner per barcode is the greatest (effective_date, cost_id) not after
    the day, found with a plain aggregate that combines map-side.
    """
    t = parse_day(day)
    best = F.max_by(F.struct("effective_date", "cost_id", "cost", "wholesale_price",
                             "retail_price"), F.struct("effective_date", "cost_id"))
    return (costs.where(F.col("barcode").isNotNull() & (F.col("effective_date") <= F.lit(t)))
            .groupBy("barcode").agg(best.alias("r"))
            .select("barcode", "r.effective_date", "r.cost_id", "r.cost", "r.wholesale_price",
                    "r.retail_price"))


def same_day_cost_conflicts(costs: DataFrame) -> DataFrame:
    """Barcode-days with several revisions, the one kept and whether costs disagree."""
    return (costs.where(F.col("barcode").isNotNull())
            .groupBy("barcode", "effective_date")
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.countDistinct("cost").alias("distinct_costs"),
                 F.max("cost_id").alias("kept_cost_id"),
                 F.max_by("cost", "cost_id").alias("kept_cost"),
                 F.min("cost").alias("lowest_cost"), F.max("cost").alias("highest_cost"))
            .where(F.col("revisions") >= 2))


def backdated_cost_revisions(costs: DataFrame, block: int = 4096) -> DataFrame:
    """Revisions recorded after an earlier-recorded revision with a later effective date.

    The running maximum of effective dates in revision-id order is split into
    blocks of ``block`` consecutive ids per barcode, so no task orders a whole
    barcode's history: each block computes its own running maximum, and the
    maximum of all earlier blocks of the barcode comes from a window over the
    per-block maxima.
    """
    scoped = (costs.where(F.col("barcode").isNotNull())
              .select("cost_id", "barcode", "effective_date", "loaded_at",
                      F.floor(F.col("cost_id") / block).alias("_blk")))
    in_block = Window.partitionBy("barcode", "_blk").orderBy("cost_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    running = scoped.withColumn("_in", F.max("effective_date").over(in_block))
    earlier_blocks = Window.partitionBy("barcode").orderBy("_blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = (scoped.groupBy("barcode", "_blk").agg(F.max("effective_date").alias("_m"))
             .select("barcode", "_blk", F.max("_m").over(earlier_blocks).alias("_before")))
    latest_earlier = F.greatest("_in", "_before")
    joined = running.join(prior, ["barcode", "_blk"]).withColumn("superseded_by_date",
                                                                 latest_earlier)
    return (joined.where(F.col("superseded_by_date") > F.col("effective_date"))
            .select("cost_id", "barcode", "effective_date", "loaded_at", "superseded_by_date",
                    F.datediff(F.to_date("loaded_at"), F.col("effective_date"))
                    .alias("record_lag_days")))


def orphan_costs(items: DataFrame, costs: DataFrame) -> DataFrame:
    """Revisions whose barcode matches no item master barcode."""
    known = items.where(F.col("barcode").isNotNull()).select("barcode").distinct()
    return (costs.where(F.col("barcode").isNotNull()).join(known, "barcode", "left_anti")
            .select("cost_id", "barcode", "effective_date", "cost"))


def cost_feed_vs_revisions(feed_lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Reconcile valid supplier feed rows with the cost history of the same barcode and day.

    ``status`` is ``missing`` when the barcode has no revision dated the feed
    row's effective date, ``matched`` when one of that day's revisions carries
    the feed's cost, and ``different_cost`` otherwise; ``latest_cost`` is the
    cost of that day's highest revision id.  Revisions are reduced per barcode
    and day (combining map-side) before they meet the feed rows.
    """
    rows = cost_feed_rows(feed_lines)
    per_day = (costs.where(F.col("barcode").isNotNull())
               .groupBy("barcode", "effective_date")
               .agg(F.count(F.lit(1)).alias("revisions"),
                    F.max_by("cost", "cost_id").alias("latest_cost"),
                    F.collect_set("cost").alias("_costs")))
    joined = rows.join(per_day, ["barcode", "effective_date"], "left")
    status = (F.when(F.col("revisions").isNull(), F.lit("missing"))
              .when(F.array_contains(F.col("_costs"), F.col("cost")), F.lit("matched"))
              .otherwise(F.lit("different_cost")))
    return joined.select("file_name", "line_no", "barcode", "effective_date",
                         F.col("cost").alias("feed_cost"),
                         F.coalesce("revisions", F.lit(0).cast("bigint")).alias("revisions"),
                         "latest_cost", status.alias("status"))
