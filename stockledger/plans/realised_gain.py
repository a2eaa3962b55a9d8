"""What rising costs earned on goods sold, and what they still promise on goods held.

Stock carries the average cost it was bought at.  Set against the cost of replacing
it on the day, goods sold show the realised holding gain and goods held the
unrealised one.  The average depends on every receipt and sale before, so the days of
a branch and item are folded in order.  They are sums per day, so the calendar limits
how many there are, however often an item moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.quantities import day_range, signed_quantity
from stockledger.plans.blocks import eligible_items
from stockledger.plans.stock_flow import KEY, newest_versions, price_periods, spread

AMOUNTS = ["sold_average", "sold_replacement", "stock_average", "stock_replacement"]
_STATE = "struct<units:double,value:double,sold_average:double,sold_replacement:double,months:array<struct<month:date,{}>>>"


def _after_day(state: Column, day: Column) -> Column:
    """Stock and sums after a day's receipts and then its outflow, or after a month's report."""
    report = F.struct(F.trunc(day["day"], "month").alias("month"), state["sold_average"].alias("sold_average"),
                      state["sold_replacement"].alias("sold_replacement"), state["value"].alias("stock_average"),
                      (state["units"] * day["cost"]).alias("stock_replacement"))
    reported = F.struct(state["units"].alias("units"), state["value"].alias("value"), F.lit(0.0).alias("sold_average"),
                        F.lit(0.0).alias("sold_replacement"),
                        F.concat(state["months"], F.array(report)).alias("months"))
    stocked = state["units"] + day["received"]
    value = state["value"] + day["received"] * day["cost"]
    left = F.greatest(stocked - day["sold"], F.lit(0.0))
    kept = F.when(left > 0, value * (left / stocked)).otherwise(0.0)
    beyond = F.greatest(day["sold"] - stocked, F.lit(0.0)) * day["cost"]
    moved = F.struct(left.alias("units"), kept.alias("value"),
                     (state["sold_average"] + (value - kept) + beyond).alias("sold_average"),
                     (state["sold_replacement"] + day["sold"] * day["cost"]).alias("sold_replacement"),
                     state["months"].alias("months"))
    return F.when(day["closing"], reported).otherwise(moved)


def holding_gain_realised(items: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame,
                          start: str | dt.date = "2024-01-01", end: str | dt.date = "2025-06-30") -> DataFrame:
    """Goods sold and held per branch and month, at moving average and at replacement cost.

    ``start`` is the first day of a month and ``end`` the last of one.  The count on the
    day before ``start`` opens the stock.  Sales beyond the stock cost what the goods cost
    that day.  Goods lacking a barcode, or a cost on any day needed, are left out.
    """
    first, last = day_range(start, end)
    opening_day = first - dt.timedelta(1)
    sq = signed_quantity().cast("double")
    rows = (newest_versions(movements)
            .where(F.col("movement_date").between(F.lit(first), F.lit(last)) & (sq != 0))
            .select(*KEY, F.col("movement_date").alias("day"), sq.alias("units")))
    moved = (spread(rows, *KEY, "day").groupBy(*KEY, "day")
             # Whole thousandths add up exactly in any order.
             .agg(*(F.sum(F.when(side > 0, F.round(side * 1000)).otherwise(0.0)).alias(name)
                    for name, side in (("received", F.col("units")), ("sold", -F.col("units"))))))
    opening = (counts.where((F.col("stock_date") == F.lit(opening_day)) & F.col("on_hand").isNotNull())
               .groupBy(*KEY).agg(F.greatest(F.max("on_hand") * 1000, F.lit(0)).cast("double").alias("received"))
               .withColumns({"day": F.lit(opening_day), "sold": F.lit(0.0)}))
    barcodes = (eligible_items(items).where(F.col("barcode").isNotNull())
                .groupBy("item_id").agg(F.min("barcode").alias("barcode")))
    prices = price_periods(barcodes, costs).select("item_id", "since", "until", F.col("cost").cast("double").alias("cost"))
    month_ends = F.transform(F.sequence(F.lit(opening_day.replace(day=1)), F.lit(last), F.expr("interval 1 month")),
                             F.last_day)

    def in_order(closing: bool, received: Column, sold: Column) -> Column:
        return F.collect_list(F.struct("day", F.lit(closing).alias("closing"), received.alias("received"),
                                       sold.alias("sold"), "cost"))

    unpriced = F.count(F.when(F.col("cost").isNull(), 1)).alias("unpriced")
    # Months end alike in all branches, so their last days are priced and kept once for an item.
    ends = F.filter(month_ends, lambda day: day.between(F.col("since"), F.col("until")))
    closings = (prices.withColumn("day", F.explode(ends))
                .groupBy("item_id").agg(in_order(True, F.lit(0.0), F.lit(0.0)).alias("closings"), unpriced)
                .where("unpriced = 0").drop("unpriced"))
    series = (spread(moved.unionByName(opening), "item_id").join(prices, "item_id")
              .where(F.col("day").between(F.col("since"), F.col("until")))
              .groupBy(*KEY).agg(in_order(False, F.col("received"), F.col("sold")).alias("days"), unpriced)
              .where("unpriced = 0").join(closings, "item_id")
              .select("branch", F.sort_array(F.concat("days", "closings")).alias("days")))
    amounts = ",".join(f"{name}:double" for name in AMOUNTS)
    nothing = F.struct(*(F.lit(0.0),) * 4, F.array()).cast(_STATE.format(amounts))
    months = F.aggregate("days", nothing, _after_day, lambda state: state["months"])
    return (series.select("branch", F.explode(months).alias("m")).where(F.col("m.month") >= F.lit(first))
            .groupBy("branch", "m.month").agg(*(F.sum(F.col(f"m.{name}") / 1000).alias(name) for name in AMOUNTS)))
