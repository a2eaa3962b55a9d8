"""Causes of count differences, realised holding gains and forecasts, against plain loops. Small rows are made up."""

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import bag, counts, items, movements
from stockledger import jobs
from stockledger.functions.quantities import signed_quantity
from stockledger.plans import count_checks, demand, realised_gain, stock_flow

DAY = dt.timedelta(1)


def _versions(moves):
    """Distinct newest rows and all older ones per movement id, with their signed quantity."""
    newest, older = collections.defaultdict(set), collections.defaultdict(set)
    rows = {tuple(r) for r in moves.withColumn("sq", signed_quantity()).collect()}
    last = {}
    for r in rows:
        last[r[0]] = max(last.get(r[0], r[7]), r[7])
    for r in rows:
        (newest if r[7] == last[r[0]] else older)[r[0]].add(r)
    return newest, older


def _greatest(stock):
    found = {}
    for r in stock.where("on_hand is not null").collect():
        key = (r.branch, r.item_id, r.stock_date)
        found[key] = max(found.get(key, r.on_hand), r.on_hand)
    return found


def _causes(moves, stock):
    newest, older = _versions(moves)
    counted, rows = collections.defaultdict(dict), collections.defaultdict(list)
    for (branch, item, day), units in _greatest(stock).items():
        counted[branch, item][day] = units
    for found in newest.values():
        for r in found:
            rows[r[5], r[1]].append(r)
    expected = []
    for key, days in counted.items():
        for before, day in zip(sorted(days), sorted(days)[1:]):
            between = [r for r in rows[key] if r[2] and before < r[2] <= day]
            off = days[day] - days[before] - sum(r[8] or 0 for r in between)
            causes = {}
            for r in between:
                right = (r[8] or 0) + off
                fits = [right in (r[3], -(r[3] or 0)) and r[3] is not None,
                        right in {o[8] or 0 for o in older[r[0]]}, right == 0]
                if off and any(fits):
                    causes[r[0]] = min(causes.get(r[0], 3), fits.index(True))
            expected += [(*key, day, m, off, ("multiplier", "correction", "not_moved")[c], len(causes))
                         for m, c in causes.items()]
    return expected


def _random_stock(spark, seed):
    rnd = random.Random(seed)
    moves = ["movement_id,item_id,movement_date,quantity,multiplier,branch,loaded_at"]
    for _ in range(260):
        moves.append(f"{rnd.randrange(90)},{rnd.choice(['1', '2', ''])},{rnd.choice(['', *['2024-01-0%d' % rnd.randrange(1, 10)] * 9])},"
                     f"{rnd.choice(['1', '2', '3', '-2', '0', '', '1.5'])},{rnd.choice(['-1', '1', ' -1', 'x', '2', ''])},"
                     f"{rnd.choice(['1', '01'])},2024-01-1{rnd.randrange(3)} 00:00:00")
    stock = ["item_id,stock_date,on_hand,branch"]
    for _ in range(50):
        stock.append(f"{rnd.choice('123')},2024-01-0{rnd.randrange(1, 10)},{rnd.choice(['', *'0123456'])},{rnd.choice(['1', '01'])}")
    moves, stock = movements(spark, "\n".join(moves + moves[1:20])), counts(spark, "\n".join(stock))
    return moves, stock


def test_causes_of_count_differences_equal_plain_loops(spark, data_dir):
    t = jobs._t(spark, f"{data_dir}/sf0.001")
    seen = set()
    for moves, stock in [_random_stock(spark, 1), _random_stock(spark, 2), (t.movements, t.counts)]:
        got, expected = count_checks.count_difference_causes(moves, stock).collect(), _causes(moves, stock)
        assert bag(got) == bag(expected) and expected
        seen |= {r.cause for r in got}
    assert seen == {"multiplier", "correction", "not_moved"}
    assert count_checks.count_difference_causes(moves, stock.limit(0)).collect() == []
    assert count_checks.count_difference_causes(moves.limit(0), stock).collect() == []


def _realised(t, first, last):
    """Every good's days in order, one by one."""
    barcodes = {}
    for r in t.items.where("linked_flag = '0' and barcode is not null").collect():
        barcodes[r.item_id] = min(barcodes.get(r.item_id, r.barcode), r.barcode)
    prices = collections.defaultdict(list)
    for r in t.costs.orderBy("effective_date", "cost_id").collect():
        prices[r.barcode].append((r.effective_date, r.cost))
    moved = collections.defaultdict(lambda: collections.defaultdict(list))
    for found in _versions(t.movements)[0].values():
        for r in found:
            if r[2] and first <= r[2] <= last and r[8]:
                moved[r[5], r[1]][r[2]].append(r[8])
    opening = {(b, i): max(units, 0) for (b, i, day), units in _greatest(t.counts).items() if day == first - DAY}
    result = collections.defaultdict(lambda: [0.0] * 4)
    for key in {*moved, *opening}:
        history = prices.get(barcodes.get(key[1]), [])

        def cost(day):
            return next((c for since, c in reversed(history) if since <= day), None)

        days = [first - DAY + DAY * n for n in range((last - first).days + 2)]
        ends = [d for d in days if (d + DAY).day == 1]
        if any(cost(d) is None for d in {*ends, *moved[key]}):
            continue
        units = Decimal(opening.get(key, 0))
        value = float(units * cost(days[0]))
        for day in days[1:]:
            sums = result[key[0], day.replace(day=1)]
            if moved[key].get(day):
                now = float(cost(day))
                received = sum(q for q in moved[key][day] if q > 0)
                sold = -sum(q for q in moved[key][day] if q < 0)
                units, value = units + received, value + float(received) * now
                held = min(sold, units)
                left_value = value * float(held / units) if units else 0.0
                sums[0] += left_value + float(sold - held) * now
                sums[1] += float(sold) * now
                units, value = units - held, value - left_value
            if day in ends:
                sums[2] += value
                sums[3] += float(units * cost(day))
    return result


@pytest.mark.parametrize("last", [dt.date(2024, 3, 31), dt.date(2025, 6, 30)])
def test_realised_gains_equal_a_day_by_day_account(spark, data_dir, last):
    t = jobs._t(spark, f"{data_dir}/sf0.001")
    first = dt.date(2024, 1, 1)
    tables = t.items, t.movements, t.costs, t.counts
    got = {(r.branch, r.month): tuple(r)[2:]
           for r in realised_gain.holding_gain_realised(*tables, first, last).collect()}
    expected = _realised(t, first, last)
    assert got.keys() == expected.keys() and len(got) > 12
    for key, amounts in expected.items():
        assert got[key] == pytest.approx(amounts, rel=1e-9, abs=1e-6)
    empty = realised_gain.holding_gain_realised(t.items, t.movements.limit(0), t.costs, t.counts.limit(0), first, last)
    assert empty.collect() == []


def test_forecasts_hold_on_days_held_out(spark, data_dir):
    t = jobs._t(spark, f"{data_dir}/sf0.01")
    today = dt.date(2025, 6, 2)
    forecast = demand.demand_forecast(t.items, t.movements, t.counts, today)
    sold = F.when(signed_quantity() < 0, -signed_quantity()).otherwise(0).cast("double")

    def sales(since, until, name):
        rows = t.movements.distinct().where(F.col("movement_date").between(F.lit(since), F.lit(until)))
        return rows.groupBy("branch", "item_id").agg(F.sum(sold).alias(name))

    both = (forecast.join(sales(today + DAY, today + 28 * DAY, "actual"), ["branch", "item_id"], "left")
            .join(sales(today - 27 * DAY, today, "month"), ["branch", "item_id"], "left")
            .join(sales(dt.date(2024, 1, 1), today, "ever"), ["branch", "item_id"], "left").na.fill(0.0))
    days = (today - dt.date(2024, 1, 1)).days + 1
    errors = both.agg(*(F.sqrt(F.avg((F.col("actual") - guess) ** 2)) for guess in
                        (F.col("forecast_units"), F.col("month"), F.col("ever") * 28 / days)),
                      F.avg((F.col("actual") <= F.col("high_units")).cast("double")),
                      F.sum("forecast_units") / F.sum("actual")).first()
    # Sales of these tables don't change over time, so a plain average of all days does well.
    assert errors[0] < errors[1] / 2 and errors[0] < errors[2] * 1.02
    assert errors[3] > 0.85 and 0.8 < errors[4] < 1.25


def test_sold_out_days_do_not_lower_a_forecast(spark):
    """Two made-up items sell 2 a day while in stock; one is sold out for half the time."""
    goods = items(spark, "item_id,linked_flag\n1,0\n2,0\n2,0\n3,0\n4,1")
    first = dt.date(2024, 1, 1)
    rows, stock = ["movement_id,item_id,movement_date,quantity,multiplier,branch,loaded_at"], [
        "item_id,stock_date,on_hand,branch", "1,2024-01-01,500,1", "2,2024-01-01,100,1", "2,2024-02-19,0,1",
        "3,2024-01-01,7,1", "4,2024-01-01,7,1"]
    for n in range(100):
        for item in (1, 2) if n < 50 else (1,):
            rows.append(f"{n * 2 + item},{item},{first + n * DAY},2,-1,1,2024-06-01 00:00:00")
    got = {r.item_id: r for r in demand.demand_forecast(
        goods, movements(spark, "\n".join(rows)), counts(spark, "\n".join(stock)), first + 99 * DAY,
        half_life=10_000, own_days=1).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].forecast_units == pytest.approx(56, rel=0.02) == got[2].forecast_units
    assert got[3].forecast_units == 0 and got[3].order_units == 0
    assert got[2].stock_units == 0 and got[2].order_units == got[2].high_units > got[2].forecast_units
    assert got[1].stock_units == 500 - 2 * 99


def test_newest_versions_keep_distinct_rows_only(spark):
    """Made-up corrections: copies, two different newest rows, and empty values."""
    rows = ["1,5,2024-01-01,2,1,1,2024-01-02 00:00:00", "1,5,2024-01-01,2,1,1,2024-01-02 00:00:00",
            "1,5,2024-01-01,3,1,1,2024-01-02 00:00:00", "1,5,2024-01-01,9,1,1,2024-01-01 00:00:00",
            "2,,,,,1,2024-01-02 00:00:00", "2,,,,,1,2024-01-02 00:00:00", "3,5,2024-01-01,3,1,1,2024-01-01 00:00:00"]
    head = "movement_id,item_id,movement_date,quantity,multiplier,branch,loaded_at"
    kept = stock_flow.newest_versions(movements(spark, "\n".join([head, *rows])))
    assert sorted((r.movement_id, r.quantity) for r in kept.collect() if r.quantity) == [(1, 2), (1, 3), (3, 3)]
    assert kept.where("quantity is null").count() == 1


def test_price_periods_cover_every_day_once(spark, data_dir):
    t = jobs._t(spark, f"{data_dir}/sf0.001")
    lines = t.items.select("item_id", "barcode").distinct()
    ordered = collections.defaultdict(list)
    for r in stock_flow.price_periods(lines, t.costs).orderBy("since").collect():
        ordered[r.item_id, r.barcode].append((r.since, r.until))
    assert len(ordered) == lines.count() and any(len(p) > 2 for p in ordered.values())
    for periods in ordered.values():
        assert periods[0][0] == dt.date.min and periods[-1][1] == dt.date.max
        assert all(since == until + DAY for (_, until), (since, _) in zip(periods, periods[1:]))
