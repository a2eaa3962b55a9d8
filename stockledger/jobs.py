"""Standard runs of every query over a folder of input tables.

Each function takes a session and the folder holding ``item_master.parquet``,
``stock_movements.parquet``, ``cost_revisions.parquet``,
``stock_counts.parquet`` and ``cost_feed_lines.parquet``, reads the tables
with their declared schemas and returns the query's result with the standard
parameters: branch ``'1'`` and February 2024 for the ledger runs, unless a
function says otherwise.  The parameterised functions live in
:mod:`stockledger.plans`; these runs are what the command line and scheduled
jobs call.

Functions that must write (partition rewrites, backfills, feed loads) write
below the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.plans import barcode_repair, blocks, cost_reports, count_checks, demand, known_prices, ledger
from stockledger.plans import ledger_periods as periods
from stockledger.plans import ledger_reports
from stockledger.plans import master_reports, movement_reports, movement_summaries, opening_state
from stockledger.plans import realised_gain, stock_flow, stock_reports
from stockledger.plans.blocks import DEFAULT_BRANCH as B
from stockledger.plans.blocks import DEFAULT_END as E
from stockledger.plans.blocks import DEFAULT_START as S
from stockledger.plans.cost_feed import apply_cost_feed
from stockledger.session import scratch_path
from stockledger.sinks.keyed import read_keyed
from stockledger.sinks.partitioned import read_partitions, write_partitions
from stockledger.sources.delimited import (
    COST_FEED_ROWS,
    load_cost_feed,
)
from stockledger.sources.tables import STOCK_MOVEMENTS, Tables

HALF_YEAR = ("2024-01-01", "2024-06-30")


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_folder(spark, folder)


# --- the ledger ------------------------------------------------------------------------------

def inventory_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts, S, E, B)


def inventory_ledger_latest_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts, S, E, B, "latest")


def ledger_all_branches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts, S, E, None)


def inventory_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    days = ledger.inventory_days(t.items, t.movements, t.costs, t.counts, S, E, B)
    return days.select("day_class", *ledger.DAY_COLUMNS)


def _day_class(spark: SparkSession, folder: str, cls: str) -> DataFrame:
    t = _t(spark, folder)
    days = ledger.inventory_days(t.items, t.movements, t.costs, t.counts, S, E, B, classes=[cls])
    return days.select(*ledger.DAY_COLUMNS)


def days_moved_repriced(spark: SparkSession, folder: str) -> DataFrame:
    return _day_class(spark, folder, "A")


def days_moved_only(spark: SparkSession, folder: str) -> DataFrame:
    return _day_class(spark, folder, "B")


def days_repriced_only(spark: SparkSession, folder: str) -> DataFrame:
    return _day_class(spark, folder, "C")


def days_idle(spark: SparkSession, folder: str) -> DataFrame:
    return _day_class(spark, folder, "D")


def next_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    days = ledger.inventory_days(t.items, t.movements, t.costs, t.counts, S, E, B)
    return ledger.with_next_costs(days).select(
        "item_id", "barcode", "stock_date", "unit_cost", "prev_cost", "units", "next_unit_cost",
        "next_prev_cost")


def ledger_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.missing_days(t.items, t.movements, t.costs, t.counts, S, E, B)


def movements_not_repriced(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    net = blocks.net_movement(t.items, t.movements, B, S, E)
    repriced = (days_moved_repriced(spark, folder)
                .select("barcode", F.col("stock_date").alias("movement_date")).distinct())
    return net.join(repriced, ["barcode", "movement_date"], "left_anti").select(
        "item_id", "barcode", "movement_date", "net_movement")


def ledger_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write branches 1 and 2 for February, then rewrite branch 1 for the 10th to the 20th."""
    t = _t(spark, folder)
    target = scratch_path(spark, "ledger")
    for branch in ("1", "2"):
        write_partitions(ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts, S, E,
                                                 branch), target)
    write_partitions(ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts,
                                             "2024-02-10", "2024-02-20", "1"), target)
    return read_partitions(spark, target)


def monthly_runs(first: str | dt.date, last: str | dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar-month runs over a range, each starting on the previous month's last day."""
    s, e = blocks.day_range(first, last)
    runs = []
    month_start = s.replace(day=1)
    while month_start <= e:
        nxt = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        run_start = max(s, month_start - dt.timedelta(days=1))
        runs.append((run_start, min(e, nxt - dt.timedelta(days=1))))
        month_start = nxt
    return runs


def write_backfill_run(t: Tables, target: str, branch: str, run_start: dt.date,
                       run_end: dt.date, final: bool, costs: DataFrame | None = None) -> None:
    """Write one run of a backfill of consecutive runs that overlap by one day.

    A run's last day is provisional: its holding gain looks ahead to the next
    run.  Every run but the final one therefore leaves that day to the next
    run, which is the last run containing it.  The table after all runs is the
    same as if each run wrote its whole range and later runs replaced earlier
    partitions, and rerunning any single run leaves it unchanged.

    ``costs`` may hold the cost revisions with their previous costs, which runs
    otherwise look up in the whole history.
    """
    rows = ledger.ledger_stretches(t.items, t.movements, t.costs if costs is None else costs, t.counts,
                                   run_start, run_end, branch)
    if not final:
        # The last day's rows never stand for other days.
        rows = rows.where(F.col("stock_date") < F.lit(run_end))
    write_partitions(rows, target, expand=ledger.dealt_days)


def ledger_range_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the first half of 2024 for branch 1 in monthly runs overlapping by one day."""
    t = _t(spark, folder)
    target, costs_path = scratch_path(spark, "ledger-backfill"), scratch_path(spark, "previous-costs")
    costs = blocks.previous_cost(t.costs)
    costs.write.parquet(costs_path)  # the same for all runs
    costs = spark.read.schema(costs.schema).parquet(costs_path)
    runs = monthly_runs(*HALF_YEAR)
    for i, (run_start, run_end) in enumerate(runs):
        write_backfill_run(t, target, B, run_start, run_end, final=i == len(runs) - 1, costs=costs)
    return read_partitions(spark, target)


def ledger_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first half of 2024 of every branch as periods of equal days, and return them."""
    t, path = _t(spark, folder), scratch_path(spark, "ledger-periods")
    found = periods.ledger_periods(t.items, t.movements, t.costs, t.counts, *HALF_YEAR)
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def ledger_opening_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first half of 2024 month by month from stored states; return what each month opened with."""
    t = _t(spark, folder)
    states, target = scratch_path(spark, "ledger-states"), scratch_path(spark, "ledger-from-states")
    branches = t.movements.where(F.col("branch").isNotNull()).select("branch").distinct()
    months = [(max(first, end.replace(day=1)), end) for first, end in monthly_runs(*HALF_YEAR)]
    opening_state.state_before(t.costs, t.counts, months[0][0]).write(f"{states}/{months[0][0]}")
    positions = []
    for start, end in months:
        opening_state.write_run(t.items, t.movements, t.costs, t.counts, states, target, start, end, branches)
        opening = opening_state.OpeningState.read(spark, f"{states}/{start}")
        positions.append(opening_state.opening_positions(t.items, opening, branches)
                         .select(F.lit(start).alias("month"), "*"))
    return reduce(DataFrame.unionByName, positions)


# --- building blocks -------------------------------------------------------------------------

def eligible_items(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.eligible_items(_t(spark, folder).items)


def branch_movements(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.branch_movements(_t(spark, folder).movements, B, S, E)


def signed_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.signed_quantities(_t(spark, folder).movements)


def net_movement(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.net_movement(t.items, t.movements, B, S, E)


def movements_with_barcode(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.movements_with_barcode(t.items, t.movements, B, S, E)


def cost_changes_by_item(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.cost_changes_by_item(t.items, t.costs, S, E)


def repricings_without_movement(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.repricings_without_movement(t.items, t.movements, t.costs, B, S, E)


def days_without_movement(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.days_without_movement(t.items, t.movements, B, S, E)


def days_without_repricing(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.days_without_repricing(t.items, t.movements, t.costs, B, S, E)


def item_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.item_day_grid(_t(spark, folder).items, S, E)


def previous_cost(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.previous_cost(_t(spark, folder).costs)


def latest_cost_revision(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.latest_cost_revision(_t(spark, folder).costs)


def asof_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.asof_cost(t.items, t.costs, S, E)


def asof_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.asof_stock(t.items, t.counts, B, S, E)


def latest_prior_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.latest_prior_date(t.items, t.costs, S, E)


def same_day_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.same_day_cost(t.items, t.movements, t.costs, B, S, E)


def same_day_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return blocks.same_day_stock(t.items, t.movements, t.counts, B, S, E)


# --- ledger reports --------------------------------------------------------------------------

def _half_year_latest(t: Tables) -> DataFrame:
    return ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts, *HALF_YEAR, B,
                                   "latest")


def holding_gain_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger_reports.holding_gain_by_department_month(t.items, _half_year_latest(t))


def holding_gain_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    led = ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts, S, E, B, "latest")
    return ledger_reports.holding_gain_rollup(t.items, led)


def inventory_value_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    days = ledger.inventory_days(t.items, t.movements, t.costs, t.counts, S, E, None, "latest")
    return ledger_reports.inventory_value_daily(days)


def holding_gain_by_branch_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every branch's ledger for the first half of 2024, latest revision per tie, by month."""
    t = _t(spark, folder)
    led = ledger.ledger_stretches(t.items, t.movements, t.costs, t.counts, *HALF_YEAR, None,
                                  "latest")
    return ledger_reports.holding_gain_by_branch_month(led)


def top_holding_losses(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_reports.top_holding_losses(_half_year_latest(_t(spark, folder)), 20)


def cost_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger_reports.cost_change_impact(t.items, t.costs, t.counts, S, E)


# --- cost reports ----------------------------------------------------------------------------

def negative_margin_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return cost_reports.negative_margin_revisions(_t(spark, folder).costs)


def cost_revision_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return cost_reports.cost_revision_frequency(_t(spark, folder).costs)


def cost_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return cost_reports.cost_validity_intervals(_t(spark, folder).costs)


def price_list_asof(spark: SparkSession, folder: str) -> DataFrame:
    return cost_reports.price_list_asof(_t(spark, folder).costs, "2025-06-30")


def same_day_cost_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cost_reports.same_day_cost_conflicts(_t(spark, folder).costs)


def backdated_cost_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return cost_reports.backdated_cost_revisions(_t(spark, folder).costs)


def cost_feed_vs_revisions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return cost_reports.cost_feed_vs_revisions(t.feed_lines, t.costs)


def orphan_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return cost_reports.orphan_costs(t.items, t.costs)


# --- movement reports ------------------------------------------------------------------------

def running_net_movement(spark: SparkSession, folder: str) -> DataFrame:
    return movement_reports.running_net_movement(_t(spark, folder).movements)


def rolling_outflow_7d(spark: SparkSession, folder: str) -> DataFrame:
    return movement_reports.rolling_outflow_7d(_t(spark, folder).movements)


def branch_daily_movement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return movement_reports.branch_daily_movement_summary(_t(spark, folder).movements)


def approx_distinct_items_moved(spark: SparkSession, folder: str) -> DataFrame:
    return movement_reports.approx_distinct_items_moved(_t(spark, folder).movements)


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return movement_reports.approx_quantity_quantiles(_t(spark, folder).movements)


def heavy_moving_items(spark: SparkSession, folder: str) -> DataFrame:
    return movement_reports.heavy_moving_items(_t(spark, folder).movements)


def movement_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return movement_reports.movement_quality_report(t.items, t.movements)


def unknown_item_movements(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return movement_reports.unknown_item_movements(t.items, t.movements)


def movement_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all movements into a clean table keyed by movement id and return it."""
    table = scratch_path(spark, "clean-movements")
    movement_reports.merge_movements(_t(spark, folder).movements, table)
    return read_keyed(spark, table, STOCK_MOVEMENTS)


def late_movement_rerun_scope(spark: SparkSession, folder: str) -> DataFrame:
    return movement_reports.late_movement_rerun_scope(_t(spark, folder).movements,
                                                      "2024-06-01 00:00:00")


def movement_load_windows(spark: SparkSession, folder: str) -> DataFrame:
    return movement_reports.movement_load_windows(_t(spark, folder).movements)


def movement_period_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for every month, quarter of three successive months, and the whole span of 18 months."""
    table, span = scratch_path(spark, "day-summaries"), ("2024-01-01", "2025-06-30")
    movement_summaries.summarise_days(_t(spark, folder).movements, table, *span)
    months = movement_summaries.months(*span)
    quarters = [(first[0], last[1]) for first, last in zip(months, months[2:])]
    return movement_summaries.period_estimates(spark, table, [*months, *quarters, (months[0][0], months[-1][1])])


def sales_at_known_price(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return known_prices.sales_at_known_price(t.items, t.movements, t.costs)


def barcode_repairs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return barcode_repair.barcode_repairs(t.items, t.movements, t.costs)


# --- stock and master reports ----------------------------------------------------------------

def current_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    return stock_reports.current_stock_position(_t(spark, folder).counts, "2025-06-30")


def stock_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_reports.stock_count_reconciliation(t.movements, t.counts)


def negative_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stock_reports.negative_stock_counts(_t(spark, folder).counts)


def dead_stock_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_reports.dead_stock_items(t.movements, t.counts, "2025-06-30", 90)


def shared_barcode_items(spark: SparkSession, folder: str) -> DataFrame:
    return master_reports.shared_barcode_items(_t(spark, folder).items)


def duplicate_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    return master_reports.duplicate_item_rows(_t(spark, folder).items)


def items_without_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master_reports.items_without_cost(t.items, t.costs, "2024-02-29")


def barcode_item_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master_reports.barcode_item_clusters(t.items, t.movements)


# --- feeds -----------------------------------------------------------------------------------

def cost_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered cost file into typed rows and a quarantine; return the rows."""
    t = _t(spark, folder)
    rows_target = scratch_path(spark, "cost-feed-rows")
    quarantine_target = scratch_path(spark, "cost-feed-quarantine")
    load_cost_feed(t.feed_lines, rows_target, quarantine_target)
    return read_partitions(spark, rows_target, COST_FEED_ROWS)


def cost_feed_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Append what the supplier files add to a stored copy of the cost history; return it."""
    t = _t(spark, folder)
    history = scratch_path(spark, "cost-history")
    t.costs.write.parquet(history)
    return apply_cost_feed(t.feed_lines, history)


# --- stock against movements -----------------------------------------------------------------

def _all_days(t: Tables, start: str, end: str, cost_ties: str = "all") -> DataFrame:
    return ledger.inventory_days(t.items, t.movements, t.costs, t.counts, start, end, None, cost_ties)


def _all_spans(t: Tables, start: str, end: str, cost_ties: str = "all") -> DataFrame:
    return ledger.day_spans(t.items, t.movements, t.costs, t.counts, start, end, None, cost_ties)


def ledger_units_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_flow.ledger_units_drift(_all_days(t, S, E), t.movements, S, E)


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_flow.stockout_periods(_all_spans(t, *HALF_YEAR), t.movements, *HALF_YEAR)


def stock_value_bridge(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_flow.stock_value_bridge(_all_spans(t, *HALF_YEAR, "latest"), t.movements, *HALF_YEAR)


def outflow_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_flow.outflow_margin_monthly(t.items, t.movements, t.costs)


def fifo_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_flow.fifo_stock_value(t.items, t.movements, t.costs, t.counts)


def department_cost_index(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_flow.department_cost_index(t.items, t.costs, t.counts)


def stock_turnover_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return stock_flow.stock_turnover_monthly(t.items, t.movements, t.costs, t.counts)


def suspect_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return count_checks.suspect_stock_counts(t.movements, t.counts)


def count_difference_causes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return count_checks.count_difference_causes(t.movements, t.counts)


def holding_gain_realised(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return realised_gain.holding_gain_realised(t.items, t.movements, t.costs, t.counts)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return demand.demand_forecast(t.items, t.movements, t.counts)
