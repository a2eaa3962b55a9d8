"""Prices as they were known at the time, beside what later revisions made of them.

A revision has two times: the day it takes effect and the day it was recorded.  On
a given day it is known once both have passed, so the price known that day is the
newest of all revisions available so far: a running maximum over one sorted
sequence per barcode, in which no sale is paired with a revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import signed_quantity
from stockledger.plans.blocks import eligible_items
from stockledger.plans.stock_flow import FACTOR, TOTAL, VALUE, newest_versions


def known_and_final_prices(wanted: DataFrame, costs: DataFrame) -> DataFrame:
    """Each distinct ``barcode`` and ``day`` wanted, with the price ``known`` then and the ``final`` one.

    Both are structs of ``effective_date, cost_id, cost, retail_price``, null where no
    revision applies.
    """
    newest = F.max(F.struct("effective_date", "cost_id", "cost", "retail_price"))
    revisions = costs.where(F.col("barcode").isNotNull())
    recorded = F.greatest("effective_date", F.col("loaded_at").cast("date"))
    events = (revisions.groupBy("barcode", F.col("effective_date").alias("day")).agg(newest.alias("final"))
              .unionByName(revisions.groupBy("barcode", recorded.alias("day")).agg(newest.alias("known")), True)
              .unionByName(wanted.select("barcode", "day", F.lit(True).alias("wanted")), True)
              # At most one row per day, however many sales or revisions it has.
              .groupBy("barcode", "day").agg(*(F.max(c).alias(c) for c in ("final", "known", "wanted"))))
    so_far = Window.partitionBy("barcode").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.select("barcode", "day", "wanted", *(F.max(c).over(so_far).alias(c) for c in ("final", "known")))
            .where("wanted").drop("wanted"))


def sales_at_known_price(items: DataFrame, movements: DataFrame, costs: DataFrame) -> DataFrame:
    """Sales per branch, item, barcode and day at the price known that day and at the final one.

    ``restated_cost`` is what revisions recorded later changed about the cost of the
    goods sold.  Sales of items without a barcode or not in the ledger are left out.
    """
    sq = signed_quantity()
    key = ["branch", "item_id", "movement_date"]
    sold = (newest_versions(movements).where(F.col("movement_date").isNotNull() & (sq < 0))
            .groupBy(*key).agg(F.sum(-sq).cast(FACTOR).alias("units")))
    lines = eligible_items(items).where(F.col("barcode").isNotNull()).select("item_id", "barcode").distinct()
    sales = sold.join(lines, "item_id").withColumnRenamed("movement_date", "day")
    prices = known_and_final_prices(sales, costs)
    return sales.join(prices, ["barcode", "day"]).select(
        "branch", "item_id", "barcode", F.col("day").alias("movement_date"),
        F.col("units").cast(TOTAL).alias("units_out"),
        *(F.col(f"{when}.{column}").alias(f"{when}_{column}") for when in ("known", "final")
          for column in ("cost_id", "cost", "retail_price")),
        ((F.col("final.cost") - F.col("known.cost")) * F.col("units")).cast(VALUE).alias("restated_cost"))
