"""Building blocks of the ledger, each answering a question of its own.

These are the relational steps the ledger is defined by: which items are
covered, which movements count, what each day's net movement is, which cost
revision applies, and which item-days are excluded.  The ledger itself
(:mod:`stockledger.plans.ledger`) computes the same answers in a single pass;
the functions here expose each step for inspection and reports.

Keys (item ids, barcodes, branches) are compared as exact values: barcodes
and branch codes are never trimmed, and null keys never match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import day_range, multiplier_value, signed_quantity
from stockledger.operators.temporal import (
    asof_join,
    day_grid,
    latest_dates_before,
    latest_per_key,
)

MONEY = "decimal(15,4)"
UNITS = "decimal(15,3)"
NET = "decimal(18,3)"

DEFAULT_BRANCH = "1"
DEFAULT_START = "2024-02-01"
DEFAULT_END = "2024-02-29"


# --- selection -----------------------------------------------------------------------------

def eligible_items(items: DataFrame) -> DataFrame:
    """Item master rows the ledger covers: linked flag exactly ``'0'``.

    Repeated master rows stay repeated, because the ledger counts them.
    """
    return (items.where(F.col("linked_flag") == F.lit("0"))
            .select("item_id", "barcode", "section_id", "department_id", "group_id",
                    "category_id"))


def branch_movements(movements: DataFrame, branch: str, start: str | dt.date,
                     end: str | dt.date) -> DataFrame:
    """One branch's movements (exact branch text) in an inclusive day range.

    The filters are plain comparisons with typed literals, so they reach the
    Parquet scan as pushed filters.
    """
    s, e = day_range(start, end)
    return (movements
            .where((F.col("branch") == F.lit(branch))
                   & (F.col("movement_date") >= F.lit(s)) & (F.col("movement_date") <= F.lit(e)))
            .select("movement_id", "item_id", "movement_date", "quantity", "multiplier",
                    "scanned_barcode"))


def signed_quantities(movements: DataFrame) -> DataFrame:
    """Every movement with its multiplier's integer value and signed quantity."""
    return movements.select(
        "movement_id", "multiplier",
        multiplier_value("multiplier").alias("multiplier_value"),
        signed_quantity().alias("signed_quantity"))


def movements_with_barcode(items: DataFrame, movements: DataFrame, branch: str,
                           start: str | dt.date, end: str | dt.date) -> DataFrame:
    """A branch's movements of eligible items, with the item master's barcode.

    An item row repeated k times yields k rows per movement.  The join is an
    equi-join on the item id; adaptive execution splits the partition of a hot
    item when the item side is too large to broadcast.
    """
    moves = branch_movements(movements, branch, start, end)
    elig = eligible_items(items).select("item_id", "barcode")
    return (moves.join(elig, "item_id")
            .select("movement_id", "item_id", "movement_date", "quantity", "multiplier",
                    "barcode"))


def eligible_lines(items: DataFrame) -> DataFrame:
    """Distinct eligible (item_id, barcode) pairs with the number of master rows ``k``."""
    return (eligible_items(items).where(F.col("item_id").isNotNull())
            .groupBy("item_id", "barcode").agg(F.count(F.lit(1)).alias("k")))


def daily_signed_sums(movements: DataFrame, start: dt.date, end: dt.date,
                      branch: str | None) -> DataFrame:
    """Per branch, item and day: sum of signed quantities and a moved marker.

    This is the only step that reads raw movement rows.  The aggregate runs
    partially on the map side, so a hot item or branch collapses to one row
    per map task before the shuffle.
    """
    cond = ((F.col("movement_date") >= F.lit(start)) & (F.col("movement_date") <= F.lit(end))
            & F.col("item_id").isNotNull() & F.col("branch").isNotNull())
    if branch is not None:
        cond = cond & (F.col("branch") == F.lit(branch))
    return (movements.where(cond)
            .groupBy("branch", "item_id", F.col("movement_date").alias("date"))
            .agg(F.sum(signed_quantity()).alias("qty_sum")))


def net_movement(items: DataFrame, movements: DataFrame, branch: str, start: str | dt.date,
                 end: str | dt.date) -> DataFrame:
    """Net signed movement per eligible item, barcode and day of one branch.

    Movements are summed per item and day before meeting the item master, and
    the sum is multiplied by the number of identical master rows, which equals
    summing over every (movement, item row) pair.
    """
    s, e = day_range(start, end)
    sums = daily_signed_sums(movements, s, e, branch)
    return (sums.join(eligible_lines(items), "item_id")
            .select("item_id", "barcode", F.col("date").alias("movement_date"),
                    (F.col("qty_sum") * F.col("k")).cast(NET).alias("net_movement")))


# --- cost history --------------------------------------------------------------------------

def previous_cost(costs: DataFrame) -> DataFrame:
    """Each cost revision with the cost of the revision before it.

    Within one barcode (null barcodes form one group) revisions are ordered by
    effective date and revision id over the whole history.  A first revision,
    or one whose predecessor has no cost, is its own previous cost.

    The order is split by day so that no task sorts a whole barcode's history:
    revisions are ordered within their barcode-day, and the first one of a day
    takes the last cost of the barcode's previous date, carried by a window
    over dates whose size per barcode is bounded by the calendar.
    """
    day = ["barcode", "effective_date"]
    day_last = costs.groupBy(*day).agg(F.max_by("cost", "cost_id").alias("day_last"))
    by_date = Window.partitionBy("barcode").orderBy("effective_date")
    carried = day_last.select(F.col("barcode").alias("_b"), F.col("effective_date").alias("_d"),
                              F.lag("day_last").over(by_date).alias("_carried"))
    within = Window.partitionBy(*day).orderBy("cost_id")
    ranked = costs.select("*", F.lag("cost").over(within).alias("_lag"),
                          F.row_number().over(within).alias("_pos"))
    joined = ranked.join(carried, ranked["barcode"].eqNullSafe(carried["_b"])
                         & (ranked["effective_date"] == carried["_d"]), "left")
    before = F.when(F.col("_pos") == 1, F.col("_carried")).otherwise(F.col("_lag"))
    return joined.select("cost_id", "effective_date", "barcode", "cost",
                         F.coalesce(before, F.col("cost")).alias("prev_cost"),
                         "wholesale_price", "retail_price")


def latest_cost_revision(costs: DataFrame) -> DataFrame:
    """The highest-id revision of each barcode and effective date.

    The previous cost is computed on the whole history first, so the kept row
    may carry the cost of a dropped revision of the same day.
    """
    latest = latest_per_key(previous_cost(costs), ["barcode", "effective_date"], "cost_id")
    return latest.select("barcode", "effective_date", "cost_id", "cost", "prev_cost",
                         "wholesale_price", "retail_price")


def cost_changes_by_item(items: DataFrame, costs: DataFrame, start: str | dt.date,
                         end: str | dt.date) -> DataFrame:
    """Each revision dated in the range, once per eligible item row carrying its barcode."""
    s, e = day_range(start, end)
    revs = previous_cost(costs).where(F.col("effective_date").between(F.lit(s), F.lit(e)))
    elig = eligible_items(items).select("item_id", "barcode")
    return (revs.join(elig, "barcode")
            .select("item_id", "cost_id", "effective_date", "barcode", "cost", "prev_cost",
                    "wholesale_price", "retail_price"))


# --- same-day matches and exclusions ------------------------------------------------------

def same_day_cost(items: DataFrame, movements: DataFrame, costs: DataFrame, branch: str,
                  start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Moved item-days matched with their barcode's latest revision of that day."""
    s, e = day_range(start, end)
    latest = latest_cost_revision(costs).where(F.col("effective_date").between(F.lit(s), F.lit(e)))
    net = net_movement(items, movements, branch, s, e)
    joined = net.join(latest, (net["barcode"] == latest["barcode"])
                      & (net["movement_date"] == latest["effective_date"]))
    return joined.select(net["item_id"], net["barcode"], "movement_date", "net_movement",
                         "cost_id", "cost", "prev_cost", "wholesale_price", "retail_price")


def same_day_stock(items: DataFrame, movements: DataFrame, counts: DataFrame, branch: str,
                   start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Moved item-days paired with every count of the same item, branch and day."""
    s, e = day_range(start, end)
    net = net_movement(items, movements, branch, s, e)
    stock = counts.where((F.col("branch") == F.lit(branch))
                         & F.col("stock_date").between(F.lit(s), F.lit(e)))
    joined = net.join(stock, (net["item_id"] == stock["item_id"])
                      & (net["movement_date"] == stock["stock_date"]))
    return joined.select(net["item_id"], "barcode", "movement_date", "net_movement", "on_hand")


def repricings_without_movement(items: DataFrame, movements: DataFrame, costs: DataFrame,
                                branch: str, start: str | dt.date,
                                end: str | dt.date) -> DataFrame:
    """Latest revisions of a range whose barcode no eligible item moved that day."""
    s, e = day_range(start, end)
    latest = latest_cost_revision(costs).where(F.col("effective_date").between(F.lit(s), F.lit(e)))
    moved = (movements_with_barcode(items, movements, branch, s, e)
             .select("barcode", F.col("movement_date").alias("effective_date")).distinct())
    return (latest.join(moved, ["barcode", "effective_date"], "left_anti")
            .select("barcode", "effective_date", "cost_id", "cost", "prev_cost",
                    "wholesale_price", "retail_price"))


def item_day_grid(items: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every eligible item row on every day of the range, repeats kept."""
    return day_grid(eligible_items(items).select("item_id", "barcode"), start, end, "day")


def days_without_movement(items: DataFrame, movements: DataFrame, branch: str,
                          start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Grid cells where the item has no movement row in the branch that day."""
    s, e = day_range(start, end)
    moved = (branch_movements(movements, branch, s, e)
             .select("item_id", F.col("movement_date").alias("day")).distinct())
    return (item_day_grid(items, s, e).join(moved, ["item_id", "day"], "left_anti")
            .select("item_id", "barcode", "day"))


def days_without_repricing(items: DataFrame, movements: DataFrame, costs: DataFrame,
                           branch: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Grid cells with neither a movement of the item nor a revision of its barcode."""
    s, e = day_range(start, end)
    revised = (costs.where(F.col("effective_date").between(F.lit(s), F.lit(e)))
               .select("barcode", F.col("effective_date").alias("day")).distinct())
    return (days_without_movement(items, movements, branch, s, e)
            .join(revised, ["barcode", "day"], "left_anti").select("item_id", "barcode", "day"))


# --- as-of look-ups ------------------------------------------------------------------------

def _eligible_barcode_days(items: DataFrame, s: dt.date, e: dt.date) -> DataFrame:
    barcodes = (eligible_items(items).where(F.col("barcode").isNotNull())
                .select("barcode").distinct())
    return day_grid(barcodes, s, e, "day")


def latest_prior_date(items: DataFrame, costs: DataFrame, start: str | dt.date,
                      end: str | dt.date) -> DataFrame:
    """Per eligible barcode and day, the latest revision date strictly before the day."""
    s, e = day_range(start, end)
    revs = costs.where(F.col("effective_date") < F.lit(e))
    matched = latest_dates_before(_eligible_barcode_days(items, s, e), revs, "barcode", "day",
                                  "effective_date", strict=True)
    per_date = (revs.where(F.col("barcode").isNotNull())
                .groupBy("barcode", F.col("effective_date").alias("matched_date"))
                .agg(F.count(F.lit(1)).alias("revisions")))
    return (matched.where(F.col("matched_date").isNotNull())
            .join(per_date, ["barcode", "matched_date"])
            .select("barcode", "day", "matched_date", "revisions"))


def asof_cost(items: DataFrame, costs: DataFrame, start: str | dt.date,
              end: str | dt.date) -> DataFrame:
    """Per eligible barcode and day, every revision of the latest earlier date."""
    s, e = day_range(start, end)
    revs = previous_cost(costs).where(F.col("effective_date") < F.lit(e))
    joined = asof_join(_eligible_barcode_days(items, s, e), revs, "barcode", "day",
                       "effective_date", strict=True)
    return joined.select("barcode", "day", "matched_date", "cost_id", "cost", "prev_cost",
                         "wholesale_price", "retail_price")


def asof_stock(items: DataFrame, counts: DataFrame, branch: str, start: str | dt.date,
               end: str | dt.date) -> DataFrame:
    """Per eligible item and day, the branch's counts of the latest earlier count date."""
    s, e = day_range(start, end)
    item_days = day_grid(eligible_items(items).where(F.col("item_id").isNotNull())
                         .select("item_id").distinct(), s, e, "day")
    stock = (counts.where((F.col("branch") == F.lit(branch)) & (F.col("stock_date") < F.lit(e)))
             .select("item_id", "stock_date", "on_hand"))
    joined = asof_join(item_days, stock, "item_id", "day", "stock_date", strict=True)
    return joined.select("item_id", "day", "matched_date", "on_hand")

