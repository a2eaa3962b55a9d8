"""Reports that set stock against the goods that moved: drift, stockouts, value changes and margins.

Ledger days and movements meet as day-level rows of one item and branch.  Raw
movements are summed per day before they are dealt by item, so a hot item costs
a row a day; running sums over those days then give the movement
between any two ledger days without pairing them.  Reports in which equal days
count alike take the ledger's stretches of equal days (:func:`day_spans` of
:mod:`stockledger.plans.ledger`) and never write the days out.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import day_range, parse_day, signed_quantity
from stockledger.plans.blocks import eligible_items
from stockledger.plans.ledger import cell_values
from stockledger.plans.stock_reports import current_stock_position

KEY = ["branch", "item_id"]
TOTAL = "decimal(38,3)"
VALUE = "decimal(38,7)"
#: Narrow enough that a product with a cost keeps all seven decimals.
FACTOR = "decimal(20,3)"

_BEFORE = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def _or_zero(value: Column, kind: str) -> Column:
    return F.coalesce(value, F.lit(0)).cast(kind)


def _moved_days(movements: DataFrame, start: dt.date, end: dt.date, quantity: Column) -> DataFrame:
    """``quantity`` summed per branch, item and day with any movement row."""
    return (movements.where(F.col("movement_date").between(F.lit(start), F.lit(end)))
            .groupBy(*KEY, F.col("movement_date").alias("day"))
            .agg(F.sum(quantity).alias("quantity"), F.lit(True).alias("any_row")))


def _unit_days(days: DataFrame, moved: DataFrame) -> DataFrame:
    """One row per branch, item and day: greatest ledger units, and what moved."""
    held = (days.where(F.col("units").isNotNull())
            .groupBy(*KEY, F.col("stock_date").alias("day")).agg(F.max("units").alias("units")))
    return (held.unionByName(moved, allowMissingColumns=True).groupBy(*KEY, "day")
            .agg(F.max("units").alias("units"), F.max("quantity").alias("quantity"),
                 F.max("any_row").alias("any_row")))


def ledger_units_drift(days: DataFrame, movements: DataFrame, start: str | dt.date,
                       end: str | dt.date) -> DataFrame:
    """Each ledger day's units against the previous one's plus the net movement since.

    ``carried`` marks days without any movement, whose units the ledger took
    over from an earlier count.
    """
    both = _unit_days(days, _moved_days(movements, *day_range(start, end), signed_quantity()))
    line = Window.partitionBy(*KEY).orderBy("day")
    held = (both.withColumn("total", _or_zero(F.sum("quantity").over(line.rowsBetween(*_SO_FAR)), TOTAL))
            .where(F.col("units").isNotNull()))
    compared = held.select(
        *KEY, F.col("day").alias("stock_date"), F.lag("day").over(line).alias("prev_date"),
        F.lag("units").over(line).alias("prev_units"),
        (F.col("total") - F.lag("total").over(line)).cast(TOTAL).alias("moved"), "units",
        F.col("any_row").isNull().alias("carried")).where(F.col("prev_date").isNotNull())
    expected = (F.col("prev_units") + F.col("moved")).cast(TOTAL)
    return compared.select(*KEY, "stock_date", "prev_date", "prev_units", "moved", "units",
                           expected.alias("expected"),
                           (F.col("units") - expected).cast(TOTAL).alias("drift"), "carried")


def stockout_periods(spans: DataFrame, movements: DataFrame, start: str | dt.date,
                     end: str | dt.date, sales_days: int = 28) -> DataFrame:
    """Runs of ledger days with no units left, and what left stock in the days before.

    ``spans`` are the ledger's stretches of equal days.  ``outflow_28d`` covers the
    ``sales_days`` calendar days before a run.
    """
    s, e = day_range(start, end)
    sq = signed_quantity()
    units = F.array_max(F.transform(cell_values(), lambda x: x["row"]["units"]))
    stretches = (spans.where(F.col("cls").isNotNull()).select(*KEY, "day", "until", units.alias("units"))
                 .where(F.col("units").isNotNull()))
    # An item with several barcodes has a stretch for each; a day counts once, and its units are the same.
    earlier = Window.partitionBy(*KEY).orderBy("day", "until").rowsBetween(*_BEFORE)
    held = (stretches.withColumn("day", F.greatest("day", F.date_add(F.max("until").over(earlier), 1)))
            .where("day <= until"))
    moved = _moved_days(movements, s - dt.timedelta(sales_days), e, F.when(sq < 0, -sq)).drop("any_row")
    line = Window.partitionBy(*KEY).orderBy(F.unix_date("day"))
    held = (held.unionByName(moved, allowMissingColumns=True)
            .withColumn("sold", F.sum("quantity").over(line.rangeBetween(-sales_days, -1)))
            .where(F.col("units").isNotNull()))
    # All days of a run have seen the same number of stretches in stock.
    runs = held.select(*KEY, "day", "until", "sold", "units", F.lead("day").over(line).alias("next_day"),
                       F.count(F.when(F.col("units") > 0, 1)).over(line.rowsBetween(*_SO_FAR)).alias("run"))
    return (runs.where(F.col("units") <= 0).groupBy(*KEY, "run")
            .agg(F.min(F.struct("day", "sold")).alias("first"), F.max(F.struct("until", "next_day")).alias("last"),
                 F.sum(F.date_diff("until", "day") + 1).alias("out_days"))
            .select(*KEY, F.col("first.day").alias("first_day"), F.col("last.until").alias("last_day"),
                    "out_days", F.col("last.next_day").alias("back_on"),
                    _or_zero(F.col("first.sold"), TOTAL).alias("outflow_28d")))


def stock_value_bridge(spans: DataFrame, movements: DataFrame, start: str | dt.date,
                       end: str | dt.date) -> DataFrame:
    """Monthly change of stock value per branch, split by its causes.

    ``spans`` are the ledger's stretches of equal days: within one nothing moves and
    no value changes.  A line (item and barcode) enters with its first value.  Later
    changes come from new costs of the units held, from goods moved, or from counts
    that the movements don't explain.  They add up to the closing value.
    """
    s, e = day_range(start, end)
    known = F.filter(F.transform(cell_values(), lambda x: x["row"]),
                     lambda row: row["units"].isNotNull() & row["unit_cost"].isNotNull())
    most = F.array_max(F.transform(known, lambda row: F.struct(row["units"].alias("units"),
                                                               row["unit_cost"].alias("unit_cost"))))
    stretches = (spans.where(F.col("cls").isNotNull())
                 .select(*KEY, "barcode", F.col("day").alias("first"), F.col("until").alias("last"), most.alias("held"))
                 .where(F.col("held").isNotNull()))
    # A month in which nothing changes has a row as well.
    held = _by_month(stretches, s, e).select(*KEY, "barcode", F.col("first").alias("day"), "held")
    moved = _moved_days(movements, s, e, signed_quantity()).drop("any_row")
    by_day = Window.partitionBy(*KEY).orderBy("day").rangeBetween(*_SO_FAR)
    line = Window.partitionBy(*KEY, "barcode").orderBy("day")
    steps = (held.unionByName(moved, allowMissingColumns=True)
             .withColumn("total", _or_zero(F.sum("quantity").over(by_day), TOTAL))
             .where(F.col("held").isNotNull())
             .select("branch", F.trunc("day", "month").alias("month"), "held.units", "held.unit_cost",
                     F.lag("held").over(line).alias("before"),
                     (F.col("total") - F.lag("total").over(line)).cast(FACTOR).alias("moved")))
    units, cost, before = F.col("units"), F.col("unit_cost"), F.col("before")
    # Each is null on a line's first day, but for the value that enters.
    causes = {"entered": F.when(before.isNull(), units * cost),
              "revalued": before["units"] * (cost - before["unit_cost"]),
              "moved": F.col("moved") * cost,
              "unexplained": (units - before["units"] - F.col("moved")) * cost}
    change = F.when(before.isNull(), units * cost).otherwise(units * cost - before["units"] * before["unit_cost"])
    monthly = steps.groupBy("branch", "month").agg(
        F.sum(change).cast(VALUE).alias("change"),
        *(_or_zero(F.sum(amount), VALUE).alias(name) for name, amount in causes.items()))
    months = Window.partitionBy("branch").orderBy("month")
    return monthly.select(
        "branch", "month", _or_zero(F.sum("change").over(months.rowsBetween(*_BEFORE)), VALUE)
        .alias("opening_value"), *causes,
        F.sum("change").over(months.rowsBetween(*_SO_FAR)).cast(VALUE).alias("closing_value"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as the session shuffles to.

    The number is fixed: rows of this kind are small when shuffled and large in
    memory, so adaptive execution, which goes by shuffled bytes, would merge too many.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def newest_versions(movements: DataFrame) -> DataFrame:
    """The distinct rows with the greatest ``loaded_at`` of each movement id."""
    others = [c for c in movements.columns if c not in ("movement_id", "loaded_at")]
    # Rows move once, by id.  In this order the newest come first and copies follow each other.
    line = Window.partitionBy("movement_id").orderBy(F.desc("loaded_at"), *others)
    copy = reduce(and_, (F.col(c).eqNullSafe(F.lag(c).over(line)) for c in ["loaded_at", *others]),
                  F.row_number().over(line) > 1)
    return (spread(movements, "movement_id").withColumns({"_newest": F.first("loaded_at").over(line), "_copy": copy})
            .where(F.col("loaded_at").eqNullSafe(F.col("_newest")) & ~F.col("_copy")).drop("_newest", "_copy"))


def prices_on(wanted: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost and retail price in force for each ``barcode`` and ``day`` wanted.

    The newest revision up to and including the day counts.  Pairs priced by
    none are left with nulls; days of revisions are returned as well.
    """
    revisions = (costs.where(F.col("barcode").isNotNull())
                 .groupBy("barcode", F.col("effective_date").alias("day"))
                 .agg(F.max_by(F.struct("cost", "retail_price"), "cost_id").alias("price")))
    both = (revisions.unionByName(wanted.select("barcode", "day").distinct(), allowMissingColumns=True)
            .groupBy("barcode", "day").agg(F.first("price", ignorenulls=True).alias("price")))
    so_far = Window.partitionBy("barcode").orderBy("day").rowsBetween(*_SO_FAR)
    return (both.withColumn("price", F.last("price", ignorenulls=True).over(so_far))
            .select("barcode", "day", "price.cost", "price.retail_price"))


def price_periods(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """``lines`` with their cost and retail price in each period ``since`` to ``until``.

    The periods of a line cover every day once.  Days before the first revision of
    its ``barcode`` have no prices.
    """
    by_day = Window.partitionBy("barcode").orderBy("since")
    revisions = (costs.where(F.col("barcode").isNotNull())
                 .groupBy("barcode", F.col("effective_date").alias("since"))
                 .agg(F.max_by(F.struct("cost", "retail_price"), "cost_id").alias("price")))
    own = F.struct("since", F.date_sub(F.lead("since").over(by_day), 1).alias("until"), "price")
    before = F.struct(F.lit(None).cast("date").alias("since"), F.date_sub("since", 1).alias("until"),
                      F.lit(None).cast(revisions.schema["price"].dataType).alias("price"))
    periods = (revisions.select("barcode", F.when(F.lag("since").over(by_day).isNull(), F.array(before, own))
                                .otherwise(F.array(own)).alias("periods"))
               .select("barcode", F.inline("periods")))
    return (lines.join(periods, "barcode", "left")
            .select(*lines.columns, F.coalesce("since", F.lit("0001-01-01").cast("date")).alias("since"),
                    F.coalesce("until", F.lit("9999-12-31").cast("date")).alias("until"), "price.cost", "price.retail_price"))


def outflow_margin_monthly(items: DataFrame, movements: DataFrame, costs: DataFrame) -> DataFrame:
    """Gross margin of goods that left stock per branch, department and month.

    Cost and retail price are those in force on the day of the movement.  Units
    lacking either are reported apart.
    """
    sq = signed_quantity()
    rows = (newest_versions(movements).where(F.col("movement_date").isNotNull() & (sq < 0))
            .select(*KEY, F.col("movement_date").alias("day"), (-sq).alias("units")))
    sold = spread(rows, *KEY, "day").groupBy(*KEY, "day").agg(F.sum("units").cast(FACTOR).alias("units"))
    lines = eligible_items(items).select("item_id", "barcode", "department_id").distinct()
    priced = (spread(sold, "item_id").join(price_periods(lines, costs), "item_id")
              .where(F.col("day").between(F.col("since"), F.col("until"))))
    known = F.col("cost").isNotNull() & F.col("retail_price").isNotNull()
    sums = priced.groupBy("branch", "department_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("units").cast(TOTAL).alias("units_out"),
        _or_zero(F.sum(F.when(~known, F.col("units"))), TOTAL).alias("unpriced_units"),
        *(_or_zero(F.sum(F.when(known, F.col("units") * F.col(price))), VALUE).alias(name)
          for name, price in (("cost_value", "cost"), ("retail_value", "retail_price"))),
        _or_zero(F.sum(F.when(known, F.col("units") * (F.col("retail_price") - F.col("cost")))), VALUE)
        .alias("margin"))
    return sums


def _by_month(periods: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Periods ``first`` to ``last`` cut to the range and then at the ends of months."""
    first, last = F.greatest("first", F.lit(start)), F.least(F.coalesce("last", F.lit(end)), F.lit(end))
    months = F.sequence(F.trunc("first", "month"), F.col("last"), F.expr("interval 1 month"))
    return (periods.withColumns({"first": first, "last": last}).where("first <= last")
            .withColumn("month", F.explode(months))
            .withColumns({"first": F.greatest("first", "month"), "last": F.least("last", F.last_day("month"))}))


def stock_turnover_monthly(items: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame,
                           start: str | dt.date = "2024-01-01", end: str | dt.date = "2025-06-30") -> DataFrame:
    """Average stock value and turnover per branch, department and month.

    A count holds until the item's next one and a cost until the barcode's next
    revision.  Periods of an item that overlap are paired, then cut at the ends of
    months, so no day is written out.
    """
    s, e = day_range(start, end)
    # Counts move once, by item, as their order and the join with prices both need.  The last of a day is the greatest.
    stock = spread(counts.where(F.col("on_hand").isNotNull() & (F.col("stock_date") <= F.lit(e))), "item_id")
    following = F.lead("stock_date").over(Window.partitionBy("item_id", "branch").orderBy("stock_date", "on_hand"))
    held = (stock.select(*KEY, F.col("stock_date").alias("first"), F.col("on_hand").alias("units"),
                         F.coalesce(F.date_sub(following, 1), F.lit(e)).alias("last"))
            .where((F.col("first") <= F.col("last")) & (F.col("last") >= F.lit(s))))
    lines = (eligible_items(items).where(F.col("barcode").isNotNull())
             .select("item_id", "barcode", "department_id").distinct())
    prices = (price_periods(lines, costs).where(F.col("cost").isNotNull())
              .where((F.col("until") >= F.lit(s)) & (F.col("since") <= F.lit(e))))
    both = (held.join(prices, "item_id").where((F.col("first") <= F.col("until")) & (F.col("since") <= F.col("last")))
            .withColumns({"first": F.greatest("first", "since"), "last": F.least("last", "until")}))
    days = F.date_diff("last", "first") + 1
    group = ["branch", "department_id", "month"]
    value = (F.col("units") * days).cast(FACTOR) * F.col("cost")
    values = _by_month(both, s, e).groupBy(*group).agg(F.sum(value).cast(VALUE).alias("value_days"))
    sold = outflow_margin_monthly(items, movements, costs).select(*(F.col(c).alias(f"_{c}") for c in group), "cost_value")
    same = [values[c].eqNullSafe(sold[f"_{c}"]) for c in group]
    average = F.col("value_days").cast("double") / F.dayofmonth(F.last_day("month"))
    return (values.join(sold, same, "left")
            .select(*group, "value_days", average.alias("average_value"),
                    _or_zero(F.col("cost_value"), VALUE).alias("cost_value"))
            .withColumn("turnover", F.when(F.col("average_value") > 0,
                                           F.col("cost_value").cast("double") / F.col("average_value"))))


def fifo_stock_value(items: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame,
                     day: str | dt.date = "2025-06-30") -> DataFrame:
    """Stock on hand valued first in, first out, beside its replacement cost.

    What is left in stock are the newest receipts.  Units they don't cover were
    there at the first count and are valued at that day's cost.  A value is null
    if a cost it needs is unknown.
    """
    day = parse_day(day)
    barcodes = (eligible_items(items).where(F.col("barcode").isNotNull())
                .groupBy("item_id").agg(F.min("barcode").alias("barcode")))
    first = counts.groupBy(*KEY).agg(F.min("stock_date").alias("first_date"))
    stock = (current_stock_position(counts, day).where(F.col("on_hand") > 0)
             .join(first, KEY).join(barcodes, "item_id")
             .select(*KEY, "barcode", "on_hand", "stock_date", "first_date"))
    sq = signed_quantity()
    receipts = (newest_versions(movements).where((sq > 0) & (F.col("movement_date") <= F.lit(day)))
                .groupBy(*KEY, F.col("movement_date").alias("day")).agg(F.sum(sq).alias("units")))
    layers = (receipts.join(stock, KEY)
              .where((F.col("day") > F.col("first_date")) & (F.col("day") <= F.col("stock_date")))
              # The opening stock is the oldest layer and covers whatever is left.
              .unionByName(stock.withColumn("day", F.col("first_date")).withColumn("units", F.col("on_hand"))))
    newer = Window.partitionBy(*KEY).orderBy(F.col("day").desc()).rowsBetween(*_BEFORE)
    left = F.col("on_hand") - _or_zero(F.sum("units").over(newer), TOTAL)
    part = F.greatest(F.least(F.col("units"), left), F.lit(0).cast(TOTAL)).cast("decimal(15,3)")
    parts = (layers.withColumn("part", part)
             .where((F.col("part") > 0) | (F.col("day") == F.col("first_date"))))
    today = stock.select("barcode", F.lit(day).alias("day"))
    prices = prices_on(parts.select("barcode", "day").unionByName(today), costs).drop("retail_price")
    values = (parts.join(prices, ["barcode", "day"], "left").groupBy(*KEY, "barcode", "on_hand").agg(
        F.sum(F.when(F.col("day") == F.col("first_date"), F.col("part"))).cast(TOTAL).alias("opening_units"),
        F.sum(F.col("part") * F.col("cost")).alias("value"),
        F.count(F.when((F.col("part") > 0) & F.col("cost").isNull(), 1)).alias("unknown")))
    now = prices.where(F.col("day") == F.lit(day)).select("barcode", F.col("cost").alias("cost_now"))
    return values.join(now, "barcode", "left").select(
        *KEY, "on_hand", "opening_units",
        F.when(F.col("unknown") == 0, F.col("value")).cast(VALUE).alias("fifo_value"),
        (F.col("on_hand") * F.col("cost_now")).cast(VALUE).alias("replacement_value"))


def department_cost_index(items: DataFrame, costs: DataFrame, counts: DataFrame,
                          base: str | dt.date = "2023-12-31", months: int = 18) -> DataFrame:
    """Cost of each department's basket at every month's end, in percent of the base day.

    The basket is what was in stock on the base day.  Lines without a positive
    cost on every one of the days are left out of all months.
    """
    base = parse_day(base)
    first = [dt.date(base.year + (base.month + i) // 12, (base.month + i) % 12 + 1, 1) for i in range(months + 1)]
    days = [base, *(day - dt.timedelta(1) for day in first[1:])]
    revision = F.struct("effective_date", "cost_id")
    prices = (costs.where(F.col("barcode").isNotNull()).groupBy("barcode")
              .agg(F.array(*(F.max_by("cost", F.when(F.col("effective_date") <= F.lit(day), revision))
                             for day in days)).alias("costs"))
              .where(F.forall("costs", lambda cost: F.coalesce(cost > 0, F.lit(False)))))
    weights = (counts.where((F.col("stock_date") == F.lit(base)) & F.col("on_hand").isNotNull())
               .groupBy(*KEY).agg(F.max("on_hand").alias("on_hand"))
               .groupBy("item_id").agg(F.sum("on_hand").cast(FACTOR).alias("weight")).where("weight > 0"))
    basket = (eligible_items(items).select("item_id", "barcode", "department_id").distinct()
              .join(weights, "item_id").join(prices, "barcode"))
    sums = basket.groupBy("department_id").agg(
        F.countDistinct("item_id").alias("basket_items"),
        *(F.sum(F.col("weight") * F.col("costs")[i]).cast("double").alias(f"_{i}") for i in range(months + 1)))
    monthly = F.explode(F.array(*(F.struct(F.lit(first[i]).alias("month"), F.col(f"_{i + 1}").alias("value"))
                                  for i in range(months))))
    return (sums.select("department_id", "basket_items", "_0", monthly.alias("m"))
            .select("department_id", "m.month", "basket_items",
                    (100 * F.col("m.value") / F.col("_0")).alias("cost_index")))
