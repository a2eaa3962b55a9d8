"""Reports over stock movements: volumes, running figures, hot keys and data quality.

Every report aggregates raw movement rows per (branch, item, day) or coarser
first.  Spark runs those aggregates partially on the map side, so the hot
item and the busiest branch shrink to one row per task before any shuffle;
windows then run over day-level rows, whose number per key is bounded by the
calendar rather than by the movement volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import multiplier_value, signed_quantity
from stockledger.sinks.keyed import upsert
from stockledger.sources.tables import STOCK_MOVEMENTS

TOTAL = "decimal(38,3)"
MOVEMENT_COLUMNS = ["movement_id", "item_id", "movement_date", "quantity", "multiplier", "branch",
                    "scanned_barcode", "loaded_at"]


def _known(movements: DataFrame) -> DataFrame:
    return movements.where(F.col("item_id").isNotNull() & F.col("movement_date").isNotNull())


def _late(days: int = 2):
    return (F.col("movement_date").isNotNull()
            & (F.datediff(F.to_date("loaded_at"), F.col("movement_date")) >= days))


def running_net_movement(movements: DataFrame) -> DataFrame:
    """Daily and month-to-date net movement per branch and item."""
    daily = (_known(movements)
             .groupBy("branch", "item_id", "movement_date")
             .agg(F.sum(signed_quantity()).alias("day_net")))
    month = Window.partitionBy("branch", "item_id", F.trunc("movement_date", "month")) \
        .orderBy("movement_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("branch", "item_id", "movement_date",
                        F.col("day_net").cast(TOTAL).alias("day_net"),
                        F.sum("day_net").over(month).cast(TOTAL).alias("month_to_date"))


def rolling_outflow_7d(movements: DataFrame, days: int = 7) -> DataFrame:
    """Outflow and inflow over the last ``days`` calendar days per branch, item and day."""
    sq = signed_quantity()
    daily = (_known(movements)
             .groupBy("branch", "item_id", "movement_date")
             .agg(F.sum(F.when(sq < 0, -sq)).alias("out_day"),
                  F.sum(F.when(sq > 0, sq)).alias("in_day")))
    span = Window.partitionBy("branch", "item_id").orderBy(F.unix_date("movement_date")) \
        .rangeBetween(-(days - 1), 0)
    zero = F.lit(0).cast(TOTAL)
    return daily.select(
        "branch", "item_id", "movement_date",
        F.coalesce(F.sum("out_day").over(span).cast(TOTAL), zero).alias("outflow_7d"),
        F.coalesce(F.sum("in_day").over(span).cast(TOTAL), zero).alias("inflow_7d"))


def branch_daily_movement_summary(movements: DataFrame) -> DataFrame:
    """Rows, distinct items, units out and in, and unusable multipliers per branch and day."""
    sq = signed_quantity()
    zero = F.lit(0).cast(TOTAL)
    return (movements.where(F.col("movement_date").isNotNull())
            .groupBy("branch", "movement_date")
            .agg(F.count(F.lit(1)).alias("movement_rows"),
                 F.countDistinct("item_id").alias("items"),
                 F.coalesce(F.sum(F.when(sq < 0, -sq)).cast(TOTAL), zero).alias("units_out"),
                 F.coalesce(F.sum(F.when(sq > 0, sq)).cast(TOTAL), zero).alias("units_in"),
                 F.count(F.when(multiplier_value("multiplier").isNull(), 1))
                 .alias("bad_multiplier_rows")))


def approx_distinct_items_moved(movements: DataFrame, method: str = "exact",
                                rsd: float = 0.01) -> DataFrame:
    """Distinct items moved per branch and day, cheap enough for the whole history.

    ``method="exact"`` deduplicates (branch, day, item) map-side and counts the
    survivors; with many branch-days of modest size this shuffles less than one
    HyperLogLog buffer per group and task, and it is exact.  ``method="sketch"``
    uses HyperLogLog++ with relative standard deviation ``rsd``, which pays off
    when single groups hold very many distinct items.
    """
    moved = movements.where(F.col("movement_date").isNotNull())
    if method == "sketch":
        estimate = F.approx_count_distinct("item_id", rsd)
        return (moved.groupBy("branch", "movement_date")
                .agg(estimate.cast("double").alias("items_estimate")))
    if method != "exact":
        raise ValueError(f"method must be 'exact' or 'sketch', not {method!r}")
    per_item = moved.select("branch", "movement_date", "item_id").distinct()
    return (per_item.groupBy("branch", "movement_date")
            .agg(F.count("item_id").cast("double").alias("items_estimate")))


def approx_quantity_quantiles(movements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """1st, 50th and 99th percentile of signed quantity per branch, by a mergeable sketch."""
    q = F.percentile_approx(signed_quantity().cast("double"), [0.01, 0.5, 0.99], accuracy)
    agg = movements.groupBy("branch").agg(F.count(signed_quantity()).alias("rows"),
                                          q.alias("q"))
    return agg.select("branch", "rows", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p99"))


def heavy_moving_items(movements: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of a branch's movement rows.

    Counts are exact: per (branch, item) they are combined map-side, and the
    per-branch totals are a tiny aggregate that adaptive execution broadcasts
    once its measured size is known.
    """
    per_item = (movements.where(F.col("item_id").isNotNull())
                .groupBy("branch", "item_id").agg(F.count(F.lit(1)).alias("n")))
    totals = per_item.groupBy("branch").agg(F.sum("n").alias("total"))
    share = (F.col("n") / F.col("total")).alias("share_estimate")
    return (per_item.join(totals, "branch").select("branch", "item_id", share)
            .where(F.col("share_estimate") >= F.lit(min_share)))


def movement_quality_report(items: DataFrame, movements: DataFrame, late_days: int = 2) -> DataFrame:
    """Per-branch counts of repeated, re-sent, incomplete, unknown, junk and late movements."""
    base = movements.groupBy("branch").agg(
        F.count(F.lit(1)).alias("movement_rows"),
        F.count(F.when(F.col("item_id").isNull(), 1)).alias("null_item"),
        F.count(F.when(F.col("movement_date").isNull(), 1)).alias("null_date"),
        F.count(F.when(F.col("quantity").isNull(), 1)).alias("null_quantity"),
        F.count(F.when(multiplier_value("multiplier").isNull(), 1)).alias("bad_multiplier"),
        F.count(F.when(_late(late_days), 1)).alias("late_rows"))
    versions = movements.groupBy(*MOVEMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    repeated = versions.groupBy("branch").agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
    resent_ids = (versions.groupBy("movement_id").agg(F.count(F.lit(1)).alias("n"))
                  .where("n > 1").select("movement_id"))
    resent = (versions.select("branch", "movement_id").distinct()
              .join(resent_ids, "movement_id", "left_semi")
              .groupBy("branch").agg(F.count(F.lit(1)).alias("resent_ids")))
    master_ids = items.select("item_id").distinct()
    unknown = (movements.where(F.col("item_id").isNotNull())
               .groupBy("branch", "item_id").agg(F.count(F.lit(1)).alias("n"))
               .join(master_ids, "item_id", "left_anti")
               .groupBy("branch").agg(F.sum("n").alias("unknown_item")))
    out = (base.join(repeated, "branch", "left").join(resent, "branch", "left")
           .join(unknown, "branch", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("branch", "movement_rows",
                      F.coalesce("repeated_rows", zero).cast("bigint").alias("repeated_rows"),
                      F.coalesce("resent_ids", zero).alias("resent_ids"),
                      "null_item", "null_date", "null_quantity",
                      F.coalesce("unknown_item", zero).cast("bigint").alias("unknown_item"),
                      "bad_multiplier", "late_rows")


def unknown_item_movements(items: DataFrame, movements: DataFrame) -> DataFrame:
    """Item codes that move but are missing from the item master."""
    per_branch = (movements.where(F.col("item_id").isNotNull())
                  .groupBy("item_id", "branch")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("movement_date").alias("first_date"),
                       F.max("movement_date").alias("last_date")))
    unknown = per_branch.join(items.select("item_id").distinct(), "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("movement_rows"),
        F.countDistinct("branch").alias("branches"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def movement_dedup(movements: DataFrame) -> DataFrame:
    """The latest version of every movement id: greatest ``loaded_at`` wins.

    The winner is the greatest struct led by ``loaded_at``, so copies collapse
    and ties between different rows resolve the same way on every run.  The
    aggregate combines map-side, and each id's group holds only its copies.
    """
    others = [c for c in MOVEMENT_COLUMNS if c not in ("movement_id", "loaded_at")]
    best = F.max(F.struct("loaded_at", *others)).alias("m")
    return (movements.groupBy("movement_id").agg(best)
            .select("movement_id", *[F.col("m." + c).alias(c) for c in MOVEMENT_COLUMNS[1:]]))


def late_movement_rerun_scope(movements: DataFrame,
                              cutoff: str | dt.datetime = "2024-06-01 00:00:00") -> DataFrame:
    """Ledger partitions to rebuild because movements arrived at or after ``cutoff``.

    A late movement's day is rebuilt, and so is the day before it, whose
    holding gain looks ahead to the late day.
    """
    t = cutoff if isinstance(cutoff, dt.datetime) else dt.datetime.fromisoformat(str(cutoff))
    # A wall-clock literal, independent of the session and process time zones.
    boundary = F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    late = movements.where((F.col("loaded_at") >= boundary)
                           & F.col("movement_date").isNotNull()
                           & (F.col("movement_date") < F.lit(t.date())))
    per_day = (late.groupBy("branch", F.col("movement_date").alias("stock_date"))
               .agg(F.count(F.lit(1)).alias("late_rows"),
                    F.min("loaded_at").alias("first_loaded_at")))
    day_before = per_day.select("branch", F.date_sub("stock_date", 1).alias("stock_date"))
    scope = per_day.select("branch", "stock_date").unionByName(day_before).distinct()
    return (scope.join(per_day, ["branch", "stock_date"], "left")
            .select("branch", "stock_date",
                    F.coalesce("late_rows", F.lit(0).cast("bigint")).alias("late_rows"),
                    "first_loaded_at"))


def movement_load_windows(movements: DataFrame, late_days: int = 2) -> DataFrame:
    """Rows loaded per branch and hour of arrival, with late rows and oldest movement day."""
    # A tumbling window over the zone-free arrival time keeps window_start zone-free too.
    return (movements
            .groupBy("branch", F.window("loaded_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("loaded_rows"),
                 F.count(F.when(_late(late_days), 1)).alias("late_rows"),
                 F.min("movement_date").alias("oldest_movement_date"))
            .select("branch", F.col("w.start").alias("window_start"), "loaded_rows",
                    "late_rows", "oldest_movement_date"))



def merge_movements(batch: DataFrame, table: str, buckets: int = 64) -> None:
    """Upsert a batch of movement rows into a clean movement table keyed by movement_id.

    The row with the later ``loaded_at`` replaces the stored one (ties resolve
    as in :func:`movement_dedup`), so applying the same rows again changes
    nothing and batches may arrive in any order.
    """
    upsert(batch, table, ["movement_id"], ["loaded_at"], STOCK_MOVEMENTS, newest=True,
           buckets=buckets)
