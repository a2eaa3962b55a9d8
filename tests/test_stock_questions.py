"""Questions about counts, barcodes and periods against exhaustive answers. All rows are made up unless read."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from helpers import bag, counts, items, movements
from stockledger import jobs
from stockledger.functions.quantities import signed_quantity
from stockledger.plans import barcode_repair, count_checks, ledger, ledger_periods
from stockledger.sources.tables import ITEM_MASTER


def _exhaustive(levels):
    """Wrong counts and their likely level, from every way of calling counts right or wrong."""
    explained = {}
    for right in itertools.product((False, True), repeat=len(levels)):
        kept = [level for level, ok in zip(levels, right) if ok]
        cost = right.count(False) + sum(a != b for a, b in zip(kept, kept[1:]))
        explained.setdefault(cost, []).append(right)
    cheapest = explained[min(explained)]
    found = []
    for i in range(len(levels)):
        if not any(right[i] for right in cheapest):
            around = set()
            for right in cheapest:
                around.add(next(levels[j] for j in range(i - 1, -1, -1) if right[j]))
                around.add(next(levels[j] for j in range(i + 1, len(levels)) if right[j]))
            found.append((i, around.pop() if len(around) == 1 else None))
    return found


def test_wrong_counts_equal_an_exhaustive_search():
    rnd = random.Random(6)
    for _ in range(600):
        levels = [rnd.choice("abc") for _ in range(rnd.randrange(1, 10))]
        got = [(i, None if like is None else levels[like]) for i, like in count_checks.wrong_counts(levels)]
        assert got == _exhaustive(levels), levels


def test_a_planted_error_is_found_and_a_theft_is_not(spark):
    moves = movements(spark, """movement_id,item_id,movement_date,quantity,multiplier,branch,loaded_at
1,1,2024-01-02,3,-1,1,2024-01-02 00:00:00
1,1,2024-01-02,2,-1,1,2024-01-03 00:00:00
2,1,2024-01-04,10,1,1,2024-01-04 00:00:00""")
    stock = counts(spark, """item_id,stock_date,on_hand,branch
1,2024-01-01,20,1
1,2024-01-02,18,1
1,2024-01-03,81,1
1,2024-01-04,28,1
1,2024-01-05,28,1
2,2024-01-01,9,1
2,2024-01-02,9,1
2,2024-01-03,5,1
2,2024-01-04,5,1
2,2024-01-05,,1""")
    got = count_checks.suspect_stock_counts(moves, stock).collect()
    assert [tuple(r) for r in got] == [("1", 1, dt.date(2024, 1, 3), 81, 18)]
    assert count_checks.suspect_stock_counts(moves, stock.limit(0)).collect() == []


def _check_digit(first: str) -> str:
    return first + str(-sum(int(d) * (1 + 2 * (i % 2)) for i, d in enumerate(first)) % 10)


def _repair(given: str, master: str) -> str | None:
    a, b = given.strip(" "), master.strip(" ")
    if a == b:
        return "space"
    if not (a.isdigit() and len(b) == 13 and b.isdigit() and _check_digit(b[:12]) == b):
        return None
    if a == b[:12]:
        return "check_digit"
    if len(a) == 13 and sum(x != y for x, y in zip(a, b)) == 1:
        return "changed"
    if any(a == b[:i] + b[i + 1:] for i in range(13)):
        return "missing"
    return "extra" if any(b == a[:i] + a[i + 1:] for i in range(len(a))) else None


def test_barcode_repairs_equal_all_pairs(spark):
    rnd = random.Random(3)
    master = [_check_digit("77000000" + f"{n:04d}") for n in (1, 10, 11, 101, 1110, 1111)]
    master += [master[0] + " ", "7700000000012", "short", "770000001234X"]
    given = ["short ", " short", "", "12a", master[3] + "\n", *(m.strip()[:12] for m in master)]
    for text in master[:6]:
        at = rnd.randrange(13)
        given += [text[:at] + "5" + text[at + 1:], text[:at] + text[at + 1:], text[:at] + "7" + text[at:], f" {text}"]
    goods = items(spark, "item_id,barcode,linked_flag\n1,,0").union(
        spark.createDataFrame([(i, m, "1", *[None] * 5) for i, m in enumerate(master)], ITEM_MASTER))
    tills = movements(spark, "movement_id,branch\n1,1").select("scanned_barcode").union(
        spark.createDataFrame([(g,) for g in given + given[:3]], "scanned_barcode string"))
    prices = spark.createDataFrame([(given[4],), (master[0],), (None,)], "barcode string")
    got = barcode_repair.barcode_repairs(goods, tills, prices).collect()
    expected = {(g, m): _repair(g, m) for g in set(given) - set(master) for m in master if _repair(g, m)}
    assert {(r.barcode, r.master_barcode): r.repair for r in got} == expected and len(got) == len(expected)
    assert {"space", "check_digit", "changed", "missing", "extra"} == set(expected.values())
    for r in got:
        assert (r.movement_rows, r.revision_rows) == ((given + given[:3]).count(r.barcode), int(r.barcode == given[4]))


def test_periods_expand_to_the_ledger_days(spark, data_dir, tmp_path):
    t = jobs._t(spark, f"{data_dir}/sf0.001")
    tables, days = (t.items, t.movements, t.costs, t.counts), ("2024-01-20", "2024-02-29")
    path = str(tmp_path / "periods")
    ledger_periods.ledger_periods(*tables, *days).write.parquet(path)
    stored = spark.read.parquet(path)
    whole = ledger.inventory_days(*tables, *days, None).select(*ledger_periods.VALUES, "stock_date")
    for first, last in (days, ("2024-02-03", "2024-02-05")):
        expected = whole.where(F.col("stock_date").between(first, last))
        assert bag(ledger_periods.days_of(stored, first, last).collect()) == bag(expected.collect())
    spans = {}
    for r in stored.collect():
        spans.setdefault(tuple(r)[:10], []).append((r.valid_from, r.valid_to, r.copies))
    for found in spans.values():
        for a, b in itertools.pairwise(sorted(found)):
            assert a[1] < b[0] and (a[1] + dt.timedelta(1) < b[0] or a[2] != b[2])
    assert stored.count() * 3 < whole.count()


def test_master_barcodes_are_not_multiplied(spark, data_dir):
    """Only unmatched barcodes are written out in variants, and those are never sent to every task."""
    plan = jobs.barcode_repairs(spark, f"{data_dir}/sf0.001")._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("Generate explode") == 1
    assert "Broadcast" not in plan.executedPlan().toString()
