"""Reports computed from the ledger: holding gain by hierarchy, stock value, losses.

Ledger rows are reduced per item (and month) before they meet the item
master, so the join with the hierarchy moves one row per item rather than one
per item-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import day_range
from stockledger.operators.temporal import latest_dates_before
from stockledger.plans.blocks import eligible_items, latest_cost_revision

GAIN_TOTAL = "decimal(38,2)"
HIERARCHY = ["section_id", "department_id", "group_id", "category_id"]


def _hierarchy(items: DataFrame, levels: list[str]) -> DataFrame:
    return items.select("item_id", *levels).distinct()


def holding_gain_by_department_month(items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Holding gain, ledger rows and items per section, department and month."""
    per_item = (ledger.groupBy("item_id", F.trunc("stock_date", "month").alias("month"))
                .agg(F.sum("holding_gain").alias("gain"), F.count(F.lit(1)).alias("rows")))
    joined = per_item.join(_hierarchy(items, HIERARCHY[:2]), "item_id")
    return (joined.groupBy("section_id", "department_id", "month")
            .agg(F.sum("gain").cast(GAIN_TOTAL).alias("holding_gain"),
                 F.sum("rows").cast("bigint").alias("ledger_rows"),
                 F.countDistinct("item_id").alias("items")))


def holding_gain_rollup(items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Holding gain with subtotals at every hierarchy level and a grand total.

    ``level`` 4 groups by all four ids, 3 by section, department and group,
    down to 0 for the grand total, so a subtotal is never confused with a null id.
    """
    per_item = ledger.groupBy("item_id").agg(F.sum("holding_gain").alias("gain"),
                                             F.count(F.lit(1)).alias("rows"))
    joined = per_item.join(_hierarchy(items, HIERARCHY), "item_id")
    rolled = joined.rollup(*HIERARCHY).agg(
        F.sum("gain").cast(GAIN_TOTAL).alias("holding_gain"),
        F.sum("rows").cast("bigint").alias("ledger_rows"),
        F.grouping_id().alias("gid"))
    level = (F.lit(4) - F.bit_count("gid")).cast("int")
    return rolled.select(level.alias("level"), *HIERARCHY, "holding_gain", "ledger_rows")


def inventory_value_daily(days: DataFrame) -> DataFrame:
    """Stock value at ledger cost, rows, items and negative rows per branch and day."""
    value = F.when(F.col("units").isNotNull() & F.col("unit_cost").isNotNull(),
                   F.col("units") * F.col("unit_cost"))
    return (days.groupBy("branch", "stock_date")
            .agg(F.sum(value).cast("decimal(38,7)").alias("stock_value"),
                 F.count(F.lit(1)).alias("ledger_rows"),
                 F.countDistinct("item_id").alias("items"),
                 F.count(F.when(F.col("units") < 0, 1)).alias("negative_rows")))


def top_holding_losses(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the largest total holding loss.

    The limit is planned as a per-partition top-k merged at the end, so only
    ``k`` rows per partition ever leave their task.
    """
    totals = (ledger.groupBy("item_id")
              .agg(F.sum("holding_gain").cast(GAIN_TOTAL).alias("total_gain"))
              .where(F.col("total_gain") < 0))
    top = totals.orderBy("total_gain", "item_id").limit(k)
    # The window has no key, but it only ever sees the k rows left by the limit.
    rank = F.row_number().over(Window.orderBy("total_gain", "item_id"))
    return top.select(rank.cast("int").alias("loss_rank"), "item_id", "total_gain")


def cost_change_impact(items: DataFrame, costs: DataFrame, counts: DataFrame,
                       start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Value effect of each cost change on the units held, over every branch.

    For each changed revision, the units held are the item counts on the latest
    count date strictly before the change, per item carrying the barcode and
    per branch; the count dates are found with the as-of operator.
    """
    s, e = day_range(start, end)
    changes = (latest_cost_revision(costs)
               .where(F.col("effective_date").between(F.lit(s), F.lit(e))
                      & F.col("barcode").isNotNull() & F.col("cost").isNotNull()
                      & F.col("prev_cost").isNotNull() & (F.col("cost") != F.col("prev_cost"))))
    carriers = eligible_items(items).where(F.col("item_id").isNotNull()) \
        .select("barcode", "item_id").distinct()
    change_items = changes.select("barcode", "effective_date").join(carriers, "barcode")
    by_count_date = (counts.where(F.col("stock_date") < F.lit(e))
                     .groupBy("item_id", "branch", "stock_date")
                     .agg(F.max("on_hand").alias("on_hand")))
    item_branches = by_count_date.select("item_id", "branch").distinct()
    left = change_items.join(item_branches, "item_id")
    matched = latest_dates_before(left, by_count_date, ["item_id", "branch"], "effective_date",
                                  "stock_date", strict=True)
    values = by_count_date.select("item_id", "branch", F.col("stock_date").alias("matched_date"),
                                  F.col("on_hand").alias("value"))
    held = (matched.join(values, ["item_id", "branch", "matched_date"])
            .groupBy("barcode", "effective_date")
            .agg(F.sum("value").alias("held")))
    out = changes.join(held, ["barcode", "effective_date"], "left")
    units = F.coalesce(F.col("held"), F.lit(0)).cast("decimal(21,3)")
    return out.select("barcode", "effective_date", "cost_id", "cost", "prev_cost",
                      units.cast("decimal(38,3)").alias("units_held"),
                      ((F.col("cost") - F.col("prev_cost")) * units).cast("decimal(38,7)")
                      .alias("impact"))



def holding_gain_by_branch_month(ledger: DataFrame) -> DataFrame:
    """Holding gain, ledger rows and items per branch and month, the chain-level view.

    Rows that stand for several days, up to the day in a column ``until``, count for each.
    """
    last = F.col("until" if "until" in ledger.columns else "stock_date")
    months = F.sequence(F.trunc("stock_date", "month"), last, F.expr("interval 1 month"))
    days = F.date_diff(F.least(last, F.last_day("month")), F.greatest("stock_date", "month")) + 1
    return (ledger.withColumn("month", F.explode(months)).withColumn("_days", days)
            .groupBy("branch", "month")
            .agg(F.sum(F.col("holding_gain") * F.col("_days")).cast(GAIN_TOTAL).alias("holding_gain"),
                 F.sum("_days").alias("ledger_rows"),
                 F.countDistinct("item_id").alias("items")))
