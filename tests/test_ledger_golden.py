"""The ledger on a hand-derived fixture covering every day class and rule."""

import datetime as dt
import decimal

import pytest

from helpers import bag, costs, counts, items, movements
from stockledger.plans import ledger

# Made-up tables for the test: six items, a week of movements, costs and counts,
# chosen so that every day class and rule appears once.
ITEMS = """item_id,barcode,linked_flag
1,A,0
2,B,0
3,C,0
4,C,0
5,E,1
6,F,0
"""
MOVES = """movement_id,item_id,movement_date,quantity,multiplier,branch
1,1,2024-03-01,50,-1,2
2,1,2024-03-02,5,-1,1
3,1,2024-03-02,2,1,1
4,1,2024-03-03,7,-1,1
5,3,2024-03-02,4,-1,1
6,5,2024-03-02,1,-1,1
7,6,2024-03-03,1,-1,1
"""
COST_ROWS = [(1, "2024-02-20", "A", "10"), (2, "2024-03-02", "A", "12"),
             (3, "2024-03-04", "A", "11.5"), (4, "2024-02-20", "B", "20"),
             (5, "2024-03-02", "B", "21"), (6, "2024-03-02", "B", "23"),
             (7, "2024-02-20", "C", "5"), (8, "2024-03-02", "C", "6"),
             (9, "2024-02-20", "E", "1"), (10, "2024-03-02", "F", "7"),
             (11, "2024-03-05", "A", "99")]
COUNTS = """item_id,stock_date,on_hand,branch
1,2024-02-28,100,1
1,2024-03-02,97,1
1,2024-03-03,90,1
2,2024-02-28,10,1
2,2024-03-01,8,1
3,2024-02-28,40,1
3,2024-03-02,36,1
4,2024-02-28,30,1
5,2024-02-28,1,1
6,2024-02-28,3,1
"""
# day_class, item_id, barcode, stock_date, net_movement, units, unit_cost, prev_cost, gain
EXPECTED = """D,1,A,2024-03-01,0,100,10,10,200
A,1,A,2024-03-02,-3,97,12,10,0
B,1,A,2024-03-03,-7,90,12,10,-45
C,1,A,2024-03-04,0,90,11.5,12,0
D,2,B,2024-03-01,0,10,20,20,20
C,2,B,2024-03-02,0,8,23,21,8
D,2,B,2024-03-03,0,8,21,20,16
D,2,B,2024-03-03,0,8,23,21,8
D,2,B,2024-03-04,0,8,21,20,16
D,2,B,2024-03-04,0,8,23,21,0
D,3,C,2024-03-01,0,40,5,5,40
A,3,C,2024-03-02,-4,36,6,5,0
D,3,C,2024-03-03,0,36,6,5,0
D,3,C,2024-03-04,0,36,6,5,0
D,4,C,2024-03-01,0,30,5,5,30
D,4,C,2024-03-03,0,30,6,5,0
D,4,C,2024-03-04,0,30,6,5,0
C,6,F,2024-03-02,0,3,7,7,0
D,6,F,2024-03-04,0,3,7,7,0"""


@pytest.fixture(scope="module")
def fixture_tables(spark):
    cost_csv = "cost_id,effective_date,barcode,cost,wholesale_price,retail_price\n" + "\n".join(
        f"{i},{d},{b},{c},{decimal.Decimal(c) + 1},{decimal.Decimal(c) + 2}"
        for i, d, b, c in COST_ROWS)
    return (items(spark, ITEMS), movements(spark, MOVES), costs(spark, cost_csv),
            counts(spark, COUNTS))


def run(tables, ties="all"):
    return ledger.inventory_ledger(*tables, "2024-03-01", "2024-03-04", "1", ties)


def test_golden_rows_and_gains(fixture_tables):
    got = run(fixture_tables).select("item_id", "barcode", "stock_date", "net_movement", "units",
                                     "unit_cost", "prev_cost", "holding_gain").collect()
    expected = []
    for line in EXPECTED.splitlines():
        _, item, bc, day, net, units, cost, prev, gain = line.split(",")
        expected.append((int(item), bc, dt.date.fromisoformat(day),
                         decimal.Decimal(net), decimal.Decimal(units), decimal.Decimal(cost),
                         decimal.Decimal(prev), decimal.Decimal(gain)))
    assert bag(got) == bag(expected)
    assert sum(r["holding_gain"] for r in got) == 293


def test_golden_prices_follow_cost(fixture_tables):
    for r in run(fixture_tables).collect():
        assert r["wholesale_price"] == r["unit_cost"] + 1
        assert r["retail_price"] == r["unit_cost"] + 2
        assert r["branch"] == "1"


def test_golden_day_classes(fixture_tables):
    days = ledger.inventory_days(*fixture_tables, "2024-03-01", "2024-03-04", "1")
    got = sorted((r["day_class"], r["item_id"], str(r["stock_date"])) for r in days.collect())
    expected = sorted((c, int(i), d) for c, i, _, d, *_ in (l.split(",") for l in EXPECTED.splitlines()))
    assert got == expected


def test_latest_cost_ties(fixture_tables):
    rows = run(fixture_tables, "latest").collect()
    assert len(rows) == 17
    assert sum(r["holding_gain"] for r in rows) == 245
    item2 = sorted((r["stock_date"], r["holding_gain"]) for r in rows if r["item_id"] == 2)
    assert [g for _, g in item2] == [20, 0, 0, 0]


def test_reversed_range_fails_before_planning(fixture_tables):
    with pytest.raises(ValueError):
        ledger.inventory_ledger(*fixture_tables, "2024-03-05", "2024-03-01", "1")


def test_single_day_run(fixture_tables):
    rows = ledger.inventory_ledger(*fixture_tables, "2024-03-03", "2024-03-03", "1").collect()
    by_item = {}
    for r in rows:
        by_item.setdefault(r["item_id"], []).append(r["holding_gain"])
    # Only item 2 has two rows on the day (tied revisions), so only it can book a gain.
    for item, gains in by_item.items():
        if item != 2:
            assert gains == [0]


def test_missing_days_reasons(fixture_tables):
    missing = ledger.missing_days(*fixture_tables, "2024-03-01", "2024-03-04", "1").collect()
    reasons = {(r["item_id"], str(r["stock_date"])): r["reason"] for r in missing}
    assert reasons[(4, "2024-03-02")] == "shared_barcode_moved"
    assert reasons[(6, "2024-03-01")] == "no_cost"
    assert reasons[(6, "2024-03-03")] == "no_count_same_day"
    assert (5, "2024-03-01") not in reasons
    assert len(missing) == 3
