"""Edge cases of the ledger rules on small tables built by each test."""

import collections
import datetime as dt
import decimal

from pyspark.sql import functions as F

from helpers import bag, costs, counts, items, movements
from stockledger.plans import ledger
from stockledger.plans.blocks import previous_cost

D = decimal.Decimal
RANGE = ("2024-03-01", "2024-03-03")


def _costs(spark, rows):
    csv = "cost_id,effective_date,barcode,cost\n" + "\n".join(rows)
    return costs(spark, csv)


def _days(spark, item_csv, move_csv, cost_rows, count_csv, ties="all"):
    return ledger.inventory_days(items(spark, item_csv), movements(spark, move_csv),
                                 _costs(spark, cost_rows), counts(spark, count_csv),
                                 *RANGE, "1", ties).collect()


# Made-up rows for the test: one item, one earlier cost and two counts.
BASE_ITEMS = "item_id,barcode,linked_flag\n1,A,0\n"
BASE_COSTS = ["1,2024-02-01,A,10"]
BASE_COUNTS = "item_id,stock_date,on_hand,branch\n1,2024-02-28,9,1\n1,2024-03-02,9,1\n"


def test_offsetting_movements_still_count_as_moved(spark):
    moves = ("movement_id,item_id,movement_date,quantity,multiplier,branch\n"
             "1,1,2024-03-02,5,1,1\n2,1,2024-03-02,5,-1,1\n")
    rows = [r for r in _days(spark, BASE_ITEMS, moves, BASE_COSTS, BASE_COUNTS)
            if str(r["stock_date"]) == "2024-03-02"]
    assert [(r["day_class"], r["net_movement"]) for r in rows] == [("B", 0)]


def test_all_null_products_give_null_net(spark):
    moves = ("movement_id,item_id,movement_date,quantity,multiplier,branch\n"
             "1,1,2024-03-02,,1,1\n2,1,2024-03-02,3,x,1\n")
    rows = [r for r in _days(spark, BASE_ITEMS, moves, BASE_COSTS, BASE_COUNTS)
            if str(r["stock_date"]) == "2024-03-02"]
    assert [(r["day_class"], r["net_movement"]) for r in rows] == [("B", None)]


def test_previous_cost_of_costs_ten_null_twelve(spark):
    got = previous_cost(_costs(spark, ["1,2024-01-01,A,10", "2,2024-01-02,A,",
                                       "3,2024-01-03,A,12"])).collect()
    by_id = {r["cost_id"]: r["prev_cost"] for r in got}
    # The revision after the null one has no usable predecessor, so it is its own previous cost.
    assert by_id == {1: D("10"), 2: D("10"), 3: D("12")}


def test_repeated_item_row(spark):
    doubled = BASE_ITEMS + "1,A,0\n"
    moves = "movement_id,item_id,movement_date,quantity,multiplier,branch\n1,1,2024-03-02,2,-1,1\n"
    cost_rows = BASE_COSTS + ["2,2024-03-03,A,11"]
    once = _days(spark, BASE_ITEMS, moves, cost_rows, BASE_COUNTS)
    twice = _days(spark, doubled, moves, cost_rows, BASE_COUNTS)
    by_class = lambda rows: collections.Counter(r["day_class"] for r in rows)
    assert by_class(twice)["D"] == 2 * by_class(once)["D"]
    assert by_class(twice)["C"] == by_class(once)["C"] == 1
    net = lambda rows: [r["net_movement"] for r in rows if r["day_class"] == "B"]
    assert net(once) == [D("-2")] and net(twice) == [D("-4")]


def test_null_keys_give_no_rows(spark):
    item_csv = "item_id,barcode,linked_flag\n2,,0\n"
    count_csv = "item_id,stock_date,on_hand,branch\n2,2024-02-28,9,1\n"
    assert _days(spark, item_csv, "movement_id,item_id,movement_date,quantity,multiplier,branch\n",
                 BASE_COSTS, count_csv) == []


def test_unique_keys_and_latest_ties_give_one_row_per_item_day(spark, data_dir):
    from stockledger import jobs
    from pyspark.sql import functions as F
    t = jobs._t(spark, f"{data_dir}/sf0.001")
    unique_items = t.items.dropDuplicates(["item_id"])
    unique_counts = t.counts.dropDuplicates(["item_id", "branch", "stock_date"])
    days = ledger.inventory_days(unique_items, t.movements, t.costs, unique_counts,
                                 "2024-02-01", "2024-02-29", "1", "latest")
    assert days.groupBy("item_id", "stock_date").count().where(F.col("count") > 1).count() == 0


def test_stretches_stand_for_equal_days(spark):
    """Quiet days share a row up to the day before a change, and overlapping barcodes keep their daily gains."""
    goods = items(spark, "item_id,barcode,linked_flag\n1,A,0\n2,B,0\n2,C,0")
    prices = costs(spark, """cost_id,effective_date,barcode,cost
1,2024-01-01,A,10
2,2024-02-08,A,12
3,2024-01-01,B,5
4,2023-12-01,C,6
5,2024-01-01,C,7""")
    stock = counts(spark, "item_id,stock_date,on_hand,branch\n1,2024-01-01,3,1\n2,2024-01-01,4,1")
    moves = movements(spark, "item_id,movement_date,quantity,multiplier,branch\n9,2024-02-01,1,1,1")
    found = ledger.ledger_stretches(goods, moves, prices, stock, "2024-02-01", "2024-02-10")
    rows = sorted((r.stock_date.day, r.until.day, r.holding_gain) for r in found.where("item_id = 1").collect())
    assert rows == [(1, 1, 0), (2, 6, 0), (7, 7, 6), (8, 8, 0), (9, 9, 0), (10, 10, 0)]
    # From B to C on each of ten days; from C back to B its cost step is 0.
    daily = ledger.on_each_day(found).where("item_id = 2 and holding_gain <> 0").collect()
    assert sorted((r.stock_date.day, r.barcode, r.holding_gain) for r in daily) == [(d, "B", 4) for d in range(1, 11)]


def test_days_are_dealt_to_many_writers(spark):
    """Cut and dealt stretches give the same day rows, and several tasks share them."""
    stretches = spark.createDataFrame(
        [(item, "A", *[None] * 7, "1", dt.date(2024, 1, 30), dt.date(2024, 2, 29)) for item in range(20)]
        + [(20, "A", *[None] * 7, "1", dt.date(2024, 2, 3), dt.date(2024, 2, 3))],
        "item_id long,barcode string,net_movement int,units int,unit_cost int,prev_cost int,wholesale_price int,"
        "retail_price int,holding_gain int,branch string,stock_date date,until date")
    dealt = ledger.dealt_days(stretches)
    assert bag(dealt.collect()) == bag(ledger.on_each_day(stretches).collect())
    assert dealt.select(F.spark_partition_id()).distinct().count() > 3
