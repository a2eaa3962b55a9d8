"""The daily inventory ledger, computed in one pass over sparse events.

For each eligible item (a *line* is a distinct eligible ``(item_id, barcode)``
pair with its number ``k`` of identical master rows) and each day of the run,
a day falls in one of four classes:

====  ======  ========  =========================================  ===========================
cls   moved   repriced  cost and prices                            units
====  ======  ========  =========================================  ===========================
A     yes     yes       that day's latest revision                 that day's counts
B     yes     no        every revision of the latest earlier date  that day's counts
C     no      yes [*]   that day's latest revision                 counts of latest earlier date
D     no      no        every revision of the latest earlier date  counts of latest earlier date
====  ======  ========  =========================================  ===========================

[*] and no eligible item with the same barcode moved that day; otherwise the
day has no row.  A, B and C rows are distinct; D rows repeat ``k`` times and
multiply by tied revisions and counts.  A missing cost or count drops the day.

**Plan.**  Instead of building four relational plans over a dense item-day
grid, the job shuffles only *sparse events* — per line and date: the day's
movement sum, the day's counts, the barcode's revision state, and whether the
barcode moved — all hash-partitioned by ``item_id`` alone.  One window per line
carries the cost and count state forward, and the dense days between two
events are generated locally with ``sequence`` afterwards.  The dense output
is therefore never shuffled, and the holding-gain window that follows reuses
the same partitioning.  The number of those partitions is fixed (the
session's shuffle partitions), because each one expands its sparse events into
dense days and must not be merged by adaptive execution on shuffled bytes.

Raw movements are aggregated map-side before any shuffle, so a hot item or
branch costs one row per task and day.  Repeated counts and revisions collapse
map-side into distinct values with their multiplicity, which rows of class D
are repeated by, so a group of copies never becomes one long array.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import day_range, holding_gain
from stockledger.operators.temporal import next_values
from stockledger.plans.blocks import (
    MONEY,
    NET,
    UNITS,
    daily_signed_sums,
    eligible_items,
    previous_cost,
)

COST_TIES = ("all", "latest")

DAY_COLUMNS = ["item_id", "barcode", "stock_date", "net_movement", "units", "unit_cost",
               "prev_cost", "wholesale_price", "retail_price"]

LEDGER_COLUMNS = ["item_id", "barcode", "net_movement", "units", "unit_cost", "prev_cost",
                  "wholesale_price", "retail_price", "holding_gain", "branch", "stock_date"]

# Order of an item's rows for the look-ahead of the holding gain: by day, then
# by every output value, so that rows sharing a day are always ordered the same.
GAIN_ORDER = ["stock_date", "barcode", "unit_cost", "prev_cost", "wholesale_price",
              "retail_price", "units", "net_movement"]

# A revision's values with the number ``n`` of revisions of the day that carry them.
_REV = "struct<cost:decimal(15,4),prev_cost:decimal(15,4)," \
       "wholesale_price:decimal(15,4),retail_price:decimal(15,4),n:bigint>"
_REV_VALUES = ["cost", "prev_cost", "wholesale_price", "retail_price"]


def _revision(n: Column) -> Column:
    return F.struct(*[F.col(c).alias(c) for c in _REV_VALUES], n.cast("bigint").alias("n"))


def _cost_states(costs: DataFrame, s: dt.date, e: dt.date, parts: int) -> DataFrame:
    """Per barcode and effective date up to ``e``: latest revision and all revisions.

    The previous cost is computed over the whole history first.  Only the dates
    a run can reach are kept: those in the range and the last one before it.
    Identical revisions of one day collapse map-side first; the reduced rows are
    then hash-partitioned by barcode once, which the per-day aggregate, the
    pruning window and the join with the lines all reuse.
    """
    with_previous = costs if "prev_cost" in costs.columns else previous_cost(costs)
    revs = with_previous.where(F.col("barcode").isNotNull() & (F.col("effective_date") <= F.lit(e)))
    # Identical revisions of one day collapse to one value with its multiplicity,
    # so a day's array holds distinct values however many copies there are.
    values = (revs.groupBy("barcode", F.col("effective_date").alias("date"), *_REV_VALUES)
              .agg(F.count(F.lit(1)).alias("n"), F.max("cost_id").alias("top_id"))
              .repartition(parts, "barcode"))
    states = (values.groupBy("barcode", "date")
              .agg(F.max_by(_revision(F.lit(1)), F.col("top_id")).alias("rev_latest"),
                   F.collect_list(_revision(F.col("n"))).alias("rev_all")))
    nxt = F.lead("date").over(Window.partitionBy("barcode").orderBy("date"))
    return (states.withColumn("_next", nxt)
            .where(F.coalesce(F.col("_next") >= F.lit(s), F.lit(True)))
            .drop("_next"))


def open_counts(counts: DataFrame, day: dt.date) -> DataFrame:
    """Counts from ``day`` on and, per branch and item, those of the last date before it.

    Each task keeps just its own last date per item before anything is shuffled, so
    a long history costs a scan but no shuffle.
    """
    latest = Window.partitionBy("branch", "item_id").orderBy(F.desc("stock_date"))
    before = (counts.where(F.col("stock_date") < F.lit(day))
              .withColumn("_age", F.rank().over(latest)).where(F.col("_age") == 1).drop("_age"))
    return before.unionByName(counts.where(F.col("stock_date") >= F.lit(day)))


#: Parts into which the rows of a branch are dealt when they meet the branch list.
BRANCH_PARTS = 64


def _in_branches(rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Rows whose branch is in the list, however long it is.

    A part number taken from the item joins the key, so the rows of a busy
    branch spread over many tasks.
    """
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BRANCH_PARTS - 1).cast("long")))
    listed = branches.select("branch").distinct().select("branch", parts.alias("_part"))
    return (rows.withColumn("_part", F.pmod(F.xxhash64("item_id"), F.lit(BRANCH_PARTS)))
            .join(listed, ["branch", "_part"], "left_semi").drop("_part"))


def day_spans(items: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame,
              start: str | dt.date, end: str | dt.date, branch: str | None = "1",
              cost_ties: str = "all", counted_lines_only: bool = True,
              branches: DataFrame | None = None, partitions: int | None = None,
              classes: Sequence[str] | None = None) -> DataFrame:
    """One row per line, branch and stretch of equal days, with its class and the arrays to expand.

    Columns: ``branch, item_id, barcode, k, day, until, cls, reason, net, stock,
    cost, distinct_rows``.  A day with an event is a stretch of its own; the quiet
    days up to the next event are one.  ``cls`` is null for days without rows and
    ``reason`` says why.  ``branch=None`` runs every branch named in ``branches``
    (or, by default, every branch text of ``movements``) in the same job.
    ``counted_lines_only`` skips lines with no count in the branch up to the
    last day, which can have no rows; reports of missing days turn it off.

    ``classes`` keeps the days of some classes only.  Without class D no quiet day
    is generated at all.

    ``partitions`` is the number of item_id partitions of the events (default:
    the session's ``spark.sql.shuffle.partitions``).  It is fixed on purpose:
    the events are sparse but every partition expands them into dense day rows,
    so adaptive execution must not merge those partitions by shuffled bytes.
    """
    if cost_ties not in COST_TIES:
        raise ValueError(f"cost_ties must be one of {COST_TIES}, not {cost_ties!r}")
    s, e = day_range(start, end)
    parts = partitions or int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if branch is None and not counted_lines_only:
        raise ValueError("every line of every branch is only listed for a single branch")
    # Distinct eligible lines, counted on an item_id partitioning that every
    # later join on item_id reuses.
    eligible = eligible_items(items).where(F.col("item_id").isNotNull())
    if counted_lines_only:
        eligible = eligible.where(F.col("barcode").isNotNull())
    lines = (eligible.repartition(parts, "item_id").groupBy("item_id", "barcode")
             .agg(F.count(F.lit(1)).alias("k")))

    # Counts of the branches in scope up to the last day, one row per item, branch and date.
    count_cond = (F.col("stock_date") <= F.lit(e)) & F.col("item_id").isNotNull()
    if branch is not None:
        count_cond = count_cond & (F.col("branch") == F.lit(branch))
    scoped_counts = counts.where(count_cond)
    if branch is None:
        if branches is None:
            branches = movements.where(F.col("branch").isNotNull()).select("branch").distinct()
        scoped_counts = _in_branches(scoped_counts, branches)
    scoped_counts = open_counts(scoped_counts.select("branch", "item_id", "stock_date", "on_hand"), s)
    # Copies of a count collapse map-side to one value with its multiplicity;
    # then the values are hash-partitioned by item_id, and every later step
    # keeps that partitioning.
    count_values = (scoped_counts.groupBy("branch", "item_id", "stock_date", "on_hand")
                    .agg(F.count(F.lit(1)).alias("n")))
    stock_days = (count_values.repartition(parts, "item_id")
                  .groupBy("branch", "item_id", F.col("stock_date").alias("date"))
                  .agg(F.collect_list(F.struct(F.col("on_hand").alias("v"), F.col("n")))
                       .alias("counts")))
    by_item = lines

    sums = daily_signed_sums(movements, s, e, branch)
    if branch is None:
        sums = _in_branches(sums, branches)
    events_move = (sums.repartition(parts, "item_id").join(by_item, "item_id")
                   .select("branch", "item_id", "barcode", "k", "date",
                           (F.col("qty_sum") * F.col("k")).alias("net"),
                           F.lit(True).alias("moved")))
    events_stock = (stock_days.join(by_item, "item_id")
                    .select("branch", "item_id", "barcode", "k", "date", "counts"))

    # Lines of each branch.  One branch: every eligible line (a line without
    # counts there yields no rows).  Every branch: the (branch, item) pairs that
    # have counts, from a two-column distinct that combines map-side.
    if branch is not None:
        branch_lines = by_item.select(F.lit(branch).alias("branch"), "item_id", "barcode", "k")
    else:
        pairs = scoped_counts.select("branch", "item_id").distinct()
        branch_lines = pairs.join(by_item, "item_id").repartition(parts, "item_id")
    events_anchor = branch_lines.withColumn("date", F.lit(s))

    # Cost states travel to their items once; only there they meet the branches.
    item_costs = (_cost_states(costs, s, e, parts).join(by_item, "barcode")
                  .select("item_id", "barcode", "k", "date", "rev_latest", "rev_all")
                  .repartition(parts, "item_id"))
    if branch is not None:
        events_cost = item_costs.withColumn("branch", F.lit(branch))
    else:
        events_cost = item_costs.join(pairs.repartition(parts, "item_id"), "item_id")
    barcode_moved = (events_move.where(F.col("barcode").isNotNull())
                     .select("branch", "barcode", "date").distinct())
    events_bmoved = (barcode_moved.join(branch_lines, ["branch", "barcode"])
                     .select("branch", "item_id", "barcode", "k", "date",
                             F.lit(True).alias("barcode_moved"))
                     .repartition(parts, "item_id"))

    events = (events_anchor
              .unionByName(events_move, allowMissingColumns=True)
              .unionByName(events_stock, allowMissingColumns=True)
              .unionByName(events_cost, allowMissingColumns=True)
              .unionByName(events_bmoved, allowMissingColumns=True))
    line = ["branch", "item_id", "barcode"]
    per_date = events.groupBy(*line, "date").agg(
        F.max("k").alias("k"),
        F.first("net", ignorenulls=True).alias("net"),
        F.coalesce(F.max("moved"), F.lit(False)).alias("moved"),
        F.first("counts", ignorenulls=True).alias("counts"),
        F.first("rev_latest", ignorenulls=True).alias("rev_latest"),
        F.first("rev_all", ignorenulls=True).alias("rev_all"),
        F.coalesce(F.max("barcode_moved"), F.lit(False)).alias("barcode_moved"))

    by_line = Window.partitionBy(*line).orderBy("date")
    before = by_line.rowsBetween(Window.unboundedPreceding, -1)
    carried = per_date.select(
        "*",
        F.last("counts", ignorenulls=True).over(before).alias("p_counts"),
        F.last("rev_latest", ignorenulls=True).over(before).alias("p_latest"),
        F.last("rev_all", ignorenulls=True).over(before).alias("p_all"),
        F.lead("date").over(by_line).alias("next_date"),
    ).where(F.col("date") >= F.lit(s))

    latest_only = cost_ties == "latest"

    def earlier_costs(latest: Column, every: Column) -> Column:
        return F.when(latest.isNull(), F.lit(None)).otherwise(
            F.array(latest) if latest_only else every)

    repriced = F.col("rev_latest").isNotNull()
    moved = F.col("moved")
    today_latest = F.array(F.col("rev_latest"))
    cls = (F.when(moved & repriced, F.lit("A"))
           .when(moved, F.lit("B"))
           .when(repriced & F.col("barcode_moved"), F.lit(None))
           .when(repriced, F.lit("C"))
           .otherwise(F.lit("D")))
    stock_today = (F.when(moved, F.col("counts")).otherwise(F.col("p_counts")))
    cost_today = F.when(repriced, today_latest).otherwise(
        earlier_costs(F.col("p_latest"), F.col("p_all")))
    no_cost = F.when(repriced, F.lit(False)).otherwise(F.col("p_latest").isNull())
    reason_today = (F.when(~moved & repriced & F.col("barcode_moved"),
                           F.lit("shared_barcode_moved"))
                    .when(no_cost, F.lit("no_cost"))
                    .when(moved & F.col("counts").isNull(), F.lit("no_count_same_day"))
                    .when(~moved & F.col("p_counts").isNull(), F.lit("no_count_earlier")))

    # State in force after this event date, for the quiet days that follow it.
    c_counts = F.coalesce(F.col("counts"), F.col("p_counts"))
    c_latest = F.coalesce(F.col("rev_latest"), F.col("p_latest"))
    c_all = F.coalesce(F.col("rev_all"), F.col("p_all"))
    quiet_cost = earlier_costs(c_latest, c_all)
    quiet_reason = (F.when(c_latest.isNull(), F.lit("no_cost"))
                    .when(c_counts.isNull(), F.lit("no_count_earlier")))
    segment_end = F.least(F.coalesce(F.date_sub(F.col("next_date"), 1), F.lit(e)), F.lit(e))

    stock_type, cost_type = f"array<struct<v:{UNITS},n:bigint>>", f"array<{_REV}>"

    def stretch(first: Column, last: Column, which: Column, net: Column, stock: Column, cost: Column,
                why: Column) -> Column:
        return F.struct(first.alias("day"), last.alias("until"), which.alias("cls"), net.cast(NET).alias("net"),
                        stock.cast(stock_type).alias("stock"), cost.cast(cost_type).alias("cost"),
                        why.alias("reason"))

    today = stretch(F.col("date"), F.col("date"), cls, F.when(moved, F.col("net")).otherwise(F.lit(0)),
                    stock_today, cost_today, reason_today)
    if classes is not None and "D" not in classes:
        return (carried.where(cls.isin(*classes)).select(*line, "k", today.alias("c")).select(*line, "k", "c.*")
                .withColumn("distinct_rows", F.lit(True)))
    quiet = stretch(F.date_add("date", 1), segment_end, F.lit("D"), F.lit(0), c_counts, quiet_cost, quiet_reason)
    stretches = F.when(segment_end > F.col("date"), F.array(today, quiet)).otherwise(F.array(today))
    cells = carried.select(*line, "k", F.explode(stretches).alias("c")).select(*line, "k", "c.*")
    if classes is not None:
        cells = cells.where(F.col("cls").isin(*classes))
    return cells.withColumn("distinct_rows", F.col("cls") != F.lit("D"))


def day_cells(*tables: DataFrame, **run) -> DataFrame:
    """The stretches of :func:`day_spans`, which takes the same arguments, one row per ``day``."""
    spans = day_spans(*tables, **run)
    if "D" not in (run.get("classes") or "D"):
        return spans.drop("until")
    return spans.withColumn("day", F.explode(F.sequence("day", "until"))).drop("until")


def cell_values() -> Column:
    """Each count value of a cell with each revision value: ``row``, and how often it occurs per item row."""
    return F.flatten(F.transform(
        F.col("stock"),
        lambda u: F.transform(F.col("cost"), lambda c: F.struct(
            F.struct(u["v"].alias("units"), c["cost"].alias("unit_cost"),
                     c["prev_cost"].alias("prev_cost"),
                     c["wholesale_price"].alias("wholesale_price"),
                     c["retail_price"].alias("retail_price")).alias("row"),
            (u["n"] * c["n"]).alias("n")))))


def expand_cells(cells: DataFrame) -> DataFrame:
    """Turn day cells into day rows: every count value with every revision value.

    Count values and revision values are distinct within a cell, so their
    pairs are distinct rows, which is what classes A, B and C keep.  Class D
    keeps repeats: each pair is repeated by the multiplicities of its count and
    revision and by the number ``k`` of identical item rows.  A column ``until``
    is kept.
    """
    last = [c for c in cells.columns if c == "until"]
    product = cell_values()
    rows = F.when(F.col("distinct_rows"), F.transform(product, lambda x: x["row"])).otherwise(
        F.flatten(F.transform(product, lambda x: F.array_repeat(
            x["row"], (x["n"] * F.col("k")).cast("int")))))
    exploded = (cells.where(F.col("cls").isNotNull())
                .select("branch", "item_id", "barcode", F.col("cls").alias("day_class"),
                        F.col("day").alias("stock_date"), *last, F.col("net").alias("net_movement"),
                        F.explode(rows).alias("r")))
    return exploded.select(
        "branch", "day_class", "item_id", "barcode", "stock_date", "net_movement",
        F.col("r.units").cast(UNITS).alias("units"),
        F.col("r.unit_cost").cast(MONEY).alias("unit_cost"),
        F.col("r.prev_cost").cast(MONEY).alias("prev_cost"),
        F.col("r.wholesale_price").cast(MONEY).alias("wholesale_price"),
        F.col("r.retail_price").cast(MONEY).alias("retail_price"), *last)


def inventory_days(items: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame,
                   start: str | dt.date, end: str | dt.date, branch: str | None = "1",
                   cost_ties: str = "all", branches: DataFrame | None = None,
                   classes: Sequence[str] | None = None) -> DataFrame:
    """All day rows of the run before the holding gain, labelled with their class.

    Columns: ``branch, day_class`` and the nine day columns.  ``classes`` keeps some
    of the classes only.
    """
    cells = day_cells(items, movements, costs, counts, start=start, end=end, branch=branch,
                      cost_ties=cost_ties, branches=branches, classes=classes)
    return expand_cells(cells)


def with_next_costs(days: DataFrame) -> DataFrame:
    """Attach the unit cost and previous cost of the item's following row in the branch."""
    nulls_first = [F.col(c).asc_nulls_first() for c in GAIN_ORDER]
    return next_values(days, ["unit_cost", "prev_cost"], ["branch", "item_id"], nulls_first)


def add_holding_gain(days: DataFrame) -> DataFrame:
    """The ledger layout: day rows with their holding gain, branch and day last."""
    nxt = with_next_costs(days)
    gain = holding_gain(F.col("unit_cost"), F.col("next_unit_cost"), F.col("next_prev_cost"),
                        F.col("units"))
    return nxt.select(*LEDGER_COLUMNS[:8], gain.alias("holding_gain"), "branch", "stock_date",
                      *(c for c in days.columns if c == "until"))


def ledger_stretches(items: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame,
                     start: str | dt.date, end: str | dt.date, branch: str | None = "1", cost_ties: str = "all",
                     branches: DataFrame | None = None) -> DataFrame:
    """The ledger with one row for successive days that repeat it, from ``stock_date`` to ``until``.

    In a quiet stretch each day is followed by an equal one, so its rows have equal
    holding gains, but for the last day, which has rows of its own.  Where an item has
    several barcodes, whose stretches can overlap, every day has rows of its own.
    """
    spans = day_spans(items, movements, costs, counts, start, end, branch, cost_ties, branches=branches)
    item = Window.partitionBy("branch", "item_id")

    def days(first: Column, last: Column) -> Column:
        return F.struct(first.alias("day"), last.alias("until"))

    day, until = F.col("day"), F.col("until")
    pieces = (F.when(day == until, F.array(days(day, until)))
              .when(F.col("_alone"), F.array(days(day, F.date_sub(until, 1)), days(until, until)))
              .otherwise(F.transform(F.sequence(day, until), lambda d: days(d, d))))
    cells = (spans.where(F.col("cls").isNotNull())
             .withColumn("_alone", F.min("barcode").over(item) == F.max("barcode").over(item))
             .withColumn("_piece", F.explode(pieces))
             .withColumns({"day": F.col("_piece.day"), "until": F.col("_piece.until")}))
    return add_holding_gain(expand_cells(cells))


def on_each_day(stretches: DataFrame) -> DataFrame:
    """The day rows of :func:`ledger_stretches`."""
    days = F.explode(F.sequence("stock_date", "until"))
    return stretches.withColumn("stock_date", days).select(*LEDGER_COLUMNS)


#: Days that one task writes together, and parts that a branch's items have on them.
DAYS_TOGETHER, ITEM_PARTS = 4, 4


def dealt_days(stretches: DataFrame) -> DataFrame:
    """The day rows of :func:`ledger_stretches`, dealt out to be written.

    Stretches are cut every few days and shuffled; only then do they become days.  So
    little is shuffled, many tasks share the days, and a day still has few files.
    """
    first, last = F.unix_date("stock_date"), F.unix_date("until")
    block = F.explode(F.sequence(F.floor(first / DAYS_TOGETHER), F.floor(last / DAYS_TOGETHER)))
    start = (F.col("_block") * DAYS_TOGETHER).cast("int")
    pieces = stretches.withColumn("_block", block).withColumns({
        "stock_date": F.greatest("stock_date", F.date_from_unix_date(start)),
        "until": F.least("until", F.date_from_unix_date(start + (DAYS_TOGETHER - 1))),
        "_part": F.pmod(F.xxhash64("item_id"), F.lit(ITEM_PARTS))})
    # The shuffled bytes say little about the rows to come, so adaptive execution may not merge parts.
    tasks = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return on_each_day(pieces.repartition(tasks, "branch", "_block", "_part"))


def inventory_ledger(items: DataFrame, movements: DataFrame, costs: DataFrame,
                     counts: DataFrame, start: str | dt.date, end: str | dt.date,
                     branch: str | None = "1", cost_ties: str = "all",
                     branches: DataFrame | None = None) -> DataFrame:
    """The daily inventory ledger of one branch (or every branch with ``branch=None``).

    ``cost_ties="latest"`` keeps only the highest revision id on days priced by
    an earlier date, so tied revisions of one day no longer multiply rows.
    """
    return on_each_day(ledger_stretches(items, movements, costs, counts, start, end, branch, cost_ties, branches))


def missing_days(items: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame,
                 start: str | dt.date, end: str | dt.date, branch: str = "1") -> DataFrame:
    """Grid cells of a run that get no ledger row, with the first reason that applies."""
    cells = day_cells(items, movements, costs, counts, start=start, end=end, branch=branch,
                      counted_lines_only=False)
    missing = cells.where(F.col("reason").isNotNull() | F.col("cls").isNull())
    return missing.select("item_id", "barcode", F.col("day").alias("stock_date"),
                          F.coalesce("reason", F.lit("no_cost")).alias("reason"))
