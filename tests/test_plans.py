"""Plan shape of the ledger: no Cartesian product, no Python code, every window keyed."""

import pytest

from stockledger import jobs
from stockledger.sinks.keyed import best_rows
from stockledger.sources.tables import read_table


@pytest.fixture(scope="module")
def ledger_plan(spark, data_dir):
    df = jobs.inventory_ledger(spark, f"{data_dir}/sf0.001")
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_product_or_python(ledger_plan):
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in ledger_plan


def test_filters_reach_the_scan(spark, data_dir):
    df = jobs.branch_movements(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(branch), IsNotNull(movement_date), EqualTo(branch,1)" in plan


def test_windows_are_keyed(spark, data_dir):
    df = jobs.inventory_ledger(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    for line in text.splitlines():
        if "windowspecdefinition(" in line:
            assert "windowspecdefinition(ORDER" not in line.replace(" ", "")


def _combines_before_the_first_shuffle(df) -> bool:
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "stock_movements" in line)
    nearest_exchange = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    return "partial_" in "\n".join(lines[nearest_exchange:scan])


@pytest.mark.parametrize("name", ["running_net_movement", "rolling_outflow_7d",
                                  "branch_daily_movement_summary", "heavy_moving_items",
                                  "stock_count_reconciliation"])
def test_movements_combine_before_the_first_shuffle(spark, data_dir, name):
    """Raw movement rows are aggregated map-side, so a hot key never reaches one task whole."""
    assert _combines_before_the_first_shuffle(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_upserts_combine_before_the_first_shuffle(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "stock_movements")
    assert _combines_before_the_first_shuffle(best_rows(rows, ["movement_id"], ["loaded_at"]))


def test_days_with_events_need_no_idle_days(spark, data_dir):
    """Only idle days are generated between events, so the other classes have no generator of days."""
    plans = [getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
             for name in ("days_moved_repriced", "days_moved_only", "days_repriced_only", "days_idle")]
    assert ["sequence(" in plan for plan in plans] == [False, False, False, True]


def test_only_the_last_earlier_counts_are_shuffled(spark, data_dir):
    """Each task keeps its last count date per item before the history of counts moves."""
    df = jobs.inventory_ledger(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "rank(stock_date" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["stockout_periods", "stock_value_bridge", "holding_gain_by_branch_month"])
def test_half_year_reports_never_write_out_days(spark, data_dir, name):
    """Equal days stay one row; where days are listed, it is for items with several barcodes, or by month."""
    lines = [line for line in _optimized(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).splitlines()
             if "Generate explode(sequence(" in line]
    assert all("trunc(" in line or "month" in line for line in lines)


def test_newest_versions_are_found_without_a_sort_before_the_shuffle(spark, data_dir):
    plan = jobs.outflow_margin_monthly(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan


@pytest.mark.parametrize("name", ["holding_gain_realised", "stock_turnover_monthly", "outflow_margin_monthly"])
def test_priced_goods_read_movements_once(spark, data_dir, name):
    """Prices meet the goods by item, so the days to be priced need not be found first."""
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "stock_movements" in line]
    assert len(scans) == 1
