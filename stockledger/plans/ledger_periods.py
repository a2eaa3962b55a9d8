"""Stores the ledger's day rows compactly, one row per stretch of equal days.

Most ledger days repeat the day before.  The ledger plans such stretches anyway
before it turns them into days, so periods are made from those directly and the
dense days never exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import day_range
from stockledger.plans.blocks import MONEY, UNITS
from stockledger.plans.ledger import cell_values, day_spans

VALUES = ["branch", "day_class", "item_id", "barcode", "net_movement", "units", "unit_cost", "prev_cost",
          "wholesale_price", "retail_price"]


def ledger_periods(items: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame,
                   start: str | dt.date, end: str | dt.date, branch: str | None = None,
                   cost_ties: str = "all", branches: DataFrame | None = None) -> DataFrame:
    """The day rows of a ledger run as periods of successive days with equal rows.

    Each period has the rows' values, its first and last day, and in ``copies`` how
    many equal rows each of its days has.
    """
    spans = day_spans(items, movements, costs, counts, start, end, branch, cost_ties, branches=branches)
    rows = spans.where(F.col("cls").isNotNull()).select("*", F.explode(cell_values()).alias("r"))
    copies = F.when(F.col("distinct_rows"), 1).otherwise(F.col("r.n") * F.col("k")).cast("long")
    values = rows.select(
        "branch", F.col("cls").alias("day_class"), "item_id", "barcode", F.col("net").alias("net_movement"),
        F.col("r.row.units").cast(UNITS).alias("units"),
        *(F.col(f"r.row.{c}").cast(MONEY).alias(c) for c in VALUES[-4:]), copies.alias("copies"),
        F.col("day").alias("valid_from"), F.col("until").alias("valid_to"))
    # Neighbouring stretches can hold equal rows, as where a count found what was there before.
    alike = Window.partitionBy(*VALUES, "copies").orderBy("valid_from")
    begins = F.coalesce(F.col("valid_from") != F.date_add(F.lag("valid_to").over(alike), 1), F.lit(True))
    numbered = (values.withColumn("_begins", begins.cast("int"))
                .withColumn("_period", F.sum("_begins").over(alike)))
    return (numbered.groupBy(*VALUES, "copies", "_period")
            .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
            .select(*VALUES, "valid_from", "valid_to", "copies"))


def days_of(periods: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The day rows of any range of days, repeats included, from stored periods."""
    s, e = day_range(start, end)
    within = periods.where((F.col("valid_from") <= F.lit(e)) & (F.col("valid_to") >= F.lit(s)))
    days = F.sequence(F.greatest("valid_from", F.lit(s)), F.least("valid_to", F.lit(e)))
    return (within.withColumn("stock_date", F.explode(days))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*VALUES, "stock_date"))
