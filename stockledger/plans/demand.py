"""Forecasts what each branch will sell of each item, as a basis for its orders.

Most items sell on a few days a year in a branch, so their own history says little.
Their daily sales are therefore drawn towards what the item sells in all branches,
adjusted to the size of the branch.  Days on which an item was sold out say nothing
about demand and don't count.  Older days count less.  Everything needed is a sum per
branch and item, which Spark combines before it shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import parse_day, signed_quantity
from stockledger.plans.blocks import eligible_items
from stockledger.plans.stock_flow import KEY, newest_versions

_SUMS = ["sold", "squares"]


def demand_forecast(items: DataFrame, movements: DataFrame, counts: DataFrame, day: str | dt.date = "2025-06-30",
                    horizon: int = 28, half_life: int = 365, own_days: int = 90) -> DataFrame:
    """Expected sales in the ``horizon`` days after ``day`` of each item a branch has counted or moved.

    A day counts half as much as one ``half_life`` days later.  With ``own_days`` such days
    of its own, an item's sales in the branch weigh as much as those in all branches.
    ``high_units`` is exceeded in about one case in ten.  ``stock_units`` is the last count
    and what moved since, null without a count; ``order_units`` fills it up to ``high_units``.
    Later rows are ignored.  Sales are distinct movements with a negative signed quantity.
    """
    today = parse_day(day)
    keep = 0.5 ** (1 / half_life)

    def weight(first: Column, last: Column) -> Column:
        """Sum of the weights of all days from ``first`` to ``last``; zero if there are none."""
        age = F.date_diff(F.lit(today), last)
        length = F.greatest(F.date_diff(last, first) + 1, F.lit(0))
        return F.pow(F.lit(keep), age) * (1 - F.pow(F.lit(keep), length)) / (1 - keep)

    sq = signed_quantity().cast("double")
    sale = F.when(sq < 0, -sq).otherwise(0.0)
    moved = (newest_versions(movements).where((F.col("movement_date") <= F.lit(today)) & sq.isNotNull())
             .groupBy(*KEY, F.col("movement_date").alias("day"))
             .agg(F.sum(sale).alias("sold"), F.sum(sale * sale).alias("squares"), F.sum(sq).alias("net")))
    counted = (counts.where((F.col("stock_date") <= F.lit(today)) & F.col("on_hand").isNotNull())
               .groupBy(*KEY, F.col("stock_date").alias("day"))
               .agg(F.max("on_hand").cast("double").alias("on_hand")))
    goods = eligible_items(items).select("item_id").distinct()
    line = Window.partitionBy(*KEY).orderBy("day")
    days = (moved.unionByName(counted, allowMissingColumns=True).join(goods, "item_id", "left_semi")
            .groupBy(*KEY, "day").agg(*(F.max(c).alias(c) for c in ("sold", "squares", "net", "on_hand")))
            .withColumns({"next": F.coalesce(F.lead("day").over(line), F.date_add(F.lit(today), 1)),
                          "counted_on": F.max(F.when(F.col("on_hand").isNotNull(), F.col("day")))
                          .over(Window.partitionBy(*KEY))}))
    # Counts are taken in the evening: an empty shelf stays empty until something is counted or moved.
    sold_out = F.when(F.col("on_hand") <= 0, weight(F.date_add("day", 1), F.date_sub("next", 1))).otherwise(0.0)
    recent = F.pow(F.lit(keep), F.date_diff(F.lit(today), "day"))
    lines = days.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.col("sold") * recent), F.lit(0.0)).alias("sold"),
        F.coalesce(F.sum(F.col("squares") * recent), F.lit(0.0)).alias("squares"),
        (weight(F.min("day"), F.lit(today)) - F.sum(sold_out)).alias("days"),
        (F.max_by("on_hand", F.when(F.col("on_hand").isNotNull(), F.col("day")))
         + F.coalesce(F.sum(F.when(F.col("day") > F.col("counted_on"), F.col("net"))), F.lit(0.0))).alias("stock_units"))

    item = lines.groupBy("item_id").agg(*((F.sum(c) / F.sum("days")).alias(f"item_{c}") for c in _SUMS))
    known = lines.join(item, "item_id")
    # A branch's size is what it sells against what its items usually sell in as many days.
    usual = F.sum(F.col("item_sold") * F.col("days"))
    size = known.groupBy("branch").agg(F.coalesce(F.try_divide(F.sum("sold"), usual), F.lit(1.0)).alias("size"))
    known = known.join(size, "branch")

    def daily(c: str) -> Column:
        return (F.col(c) + own_days * F.col(f"item_{c}") * F.col("size")) / (F.col("days") + own_days)

    expected = daily("sold") * horizon
    high = expected + 1.28 * F.sqrt(daily("squares") * horizon)
    return (known.select(*KEY, expected.alias("forecast_units"), high.alias("high_units"), "stock_units")
            .withColumn("order_units", F.greatest(
                F.col("high_units") - F.greatest(F.coalesce("stock_units", F.lit(0.0)), F.lit(0.0)), F.lit(0.0))))
