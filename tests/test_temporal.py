"""Temporal operators against brute-force definitions on small random inputs."""

import datetime as dt
import random

import pytest

from stockledger.operators.temporal import asof_join, calendar, day_grid, latest_dates_before

BASE = dt.date(2024, 1, 1)


def _random_case(seed):
    rnd = random.Random(seed)
    keys = ["a", "b", "c", None]
    left = [(rnd.choice(keys), BASE + dt.timedelta(days=rnd.randint(0, 20)), i)
            for i in range(30)]
    right = [(rnd.choice(keys), BASE + dt.timedelta(days=rnd.randint(0, 20)), rnd.randint(0, 9))
             for _ in range(40)]
    return left, right


def _brute(left, right, strict):
    out = []
    for k, d, i in left:
        earlier = [rd for rk, rd, _ in right
                   if k is not None and rk == k and (rd < d if strict else rd <= d)]
        if not earlier:
            continue
        best = max(earlier)
        out.extend((k, d, i, best, v) for rk, rd, v in right if rk == k and rd == best)
    return sorted(out)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("strict", [True, False])
def test_asof_join_equals_brute_force(spark, seed, strict):
    left, right = _random_case(seed)
    ldf = spark.createDataFrame(left, "k string, d date, i int")
    rdf = spark.createDataFrame(right, "k string, rd date, v int")
    got = asof_join(ldf, rdf, "k", "d", "rd", strict=strict)
    rows = sorted((r["k"], r["d"], r["i"], r["matched_date"], r["v"]) for r in got.collect())
    assert rows == _brute(left, right, strict)


def test_latest_dates_keeps_unmatched_rows(spark):
    ldf = spark.createDataFrame([("a", BASE), (None, BASE)], "k string, d date")
    rdf = spark.createDataFrame([("a", BASE)], "k string, rd date")
    got = latest_dates_before(ldf, rdf, "k", "d", "rd", strict=True).collect()
    assert len(got) == 2 and all(r["matched_date"] is None for r in got)


def test_calendar_and_grid(spark):
    assert calendar(spark, "2024-02-27", "2024-03-01").count() == 4
    with pytest.raises(ValueError):
        calendar(spark, "2024-03-01", "2024-02-27")
    items = spark.createDataFrame([(1,), (1,), (2,)], "item_id long")
    assert day_grid(items, "2024-02-01", "2024-02-29").count() == 3 * 29


def test_next_values(spark):
    from stockledger.operators.temporal import next_values
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, None), ("a", 3, 30), ("b", 1, 5),
                                (None, 1, 7), (None, 2, 8)], "k string, t int, v int")
    nxt = {(r["k"], r["t"]): r["next_v"] for r in next_values(df, ["v"], "k", ["t"]).collect()}
    assert nxt == {("a", 1): None, ("a", 2): 30, ("a", 3): None, ("b", 1): None,
                   (None, 1): 8, (None, 2): None}
