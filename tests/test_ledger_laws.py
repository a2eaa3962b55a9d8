"""Laws of the ledger runs on the smallest tables: branches, backfills and partition rewrites."""

import collections

import pytest
from pyspark.sql import functions as F

from stockledger import jobs
from stockledger.plans import ledger


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return jobs._t(spark, f"{data_dir}/sf0.001")


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_all_branches_equal_separate_runs(tables):
    t = tables
    every = ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts,
                                    "2024-02-01", "2024-02-29", None)
    branches = [r[0] for r in t.movements.select("branch").distinct().collect() if r[0] is not None]
    for b in branches:
        one = ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts,
                                      "2024-02-01", "2024-02-29", b)
        assert _bag(every.where(F.col("branch") == b)) == _bag(one)


def test_backfill_equals_one_long_run_except_boundary_gains(spark, data_dir, tables):
    t = tables
    long = ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts,
                                   "2024-01-01", "2024-06-30", "1")
    filled = jobs.ledger_range_backfill(spark, f"{data_dir}/sf0.001")
    cols = [c for c in long.columns if c != "holding_gain"]
    assert _bag(long.select(*cols)) == _bag(filled.select(*cols))
    month_ends = {r for r in (run_end for _, run_end in jobs.monthly_runs("2024-01-01", "2024-06-30"))}
    differing = _bag(long) - _bag(filled)
    assert all(row[-1] in month_ends for row in differing)


def test_monthly_runs_overlap_by_one_day():
    runs = jobs.monthly_runs("2024-01-01", "2024-03-31")
    assert [(str(a), str(b)) for a, b in runs] == [
        ("2024-01-01", "2024-01-31"), ("2024-01-31", "2024-02-29"), ("2024-02-29", "2024-03-31")]


def test_branch_month_gains_equal_separate_runs(spark, data_dir, tables):
    from stockledger.plans.ledger_reports import holding_gain_by_branch_month
    t = tables
    report = {(r["branch"], r["month"].month): (r["holding_gain"], r["ledger_rows"])
              for r in jobs.holding_gain_by_branch_month(spark, f"{data_dir}/sf0.001").collect()}
    one = ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts,
                                  "2024-01-01", "2024-06-30", "2", "latest")
    expected = {(r["branch"], r["month"].month): (r["holding_gain"], r["ledger_rows"])
                for r in holding_gain_by_branch_month(one).collect()}
    assert expected and all(report[k] == v for k, v in expected.items())


def test_branch_list_limits_an_all_branches_run(spark, tables):
    t = tables
    every = ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts,
                                    "2024-02-01", "2024-02-10", None)
    names = spark.createDataFrame([("1",), ("3",), ("3",), ("unknown",)], "branch string")
    listed = ledger.inventory_ledger(t.items, t.movements, t.costs, t.counts,
                                     "2024-02-01", "2024-02-10", None, branches=names)
    expected = _bag(every.where("branch in ('1', '3')"))
    assert _bag(listed) == expected and sum(expected.values()) > 0


def test_rerunning_any_backfill_run_changes_nothing(spark, tables, tmp_path):
    t = tables
    target = str(tmp_path / "backfill")
    runs = jobs.monthly_runs("2024-01-01", "2024-03-31")
    for i, (a, b) in enumerate(runs):
        jobs.write_backfill_run(t, target, "1", a, b, final=i == len(runs) - 1)
    from stockledger.sinks.partitioned import read_partitions
    before = _bag(read_partitions(spark, target))
    for i, (a, b) in enumerate(runs):
        jobs.write_backfill_run(t, target, "1", a, b, final=i == len(runs) - 1)
        assert _bag(read_partitions(spark, target)) == before
