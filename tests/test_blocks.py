"""Building blocks against brute-force definitions on small random inputs."""

import datetime as dt
import decimal
import random

import pytest

from stockledger.plans.blocks import previous_cost
from stockledger.sources.tables import COST_REVISIONS

BASE = dt.date(2024, 1, 1)


def _revisions(seed):
    rnd = random.Random(seed)
    rows = []
    for cost_id in rnd.sample(range(1, 500), 80):
        cost = None if rnd.random() < 0.15 else decimal.Decimal(rnd.randint(1, 40))
        rows.append((cost_id, BASE + dt.timedelta(days=rnd.randint(0, 6)),
                     rnd.choice(["A", "B", None]), cost, None, None,
                     dt.datetime(2024, 1, 1)))
    return rows


def _brute(rows):
    out = {}
    for barcode in {r[2] for r in rows}:
        ordered = sorted((r for r in rows if r[2] == barcode), key=lambda r: (r[1], r[0]))
        for i, r in enumerate(ordered):
            before = ordered[i - 1][3] if i > 0 else None
            out[r[0]] = before if before is not None else r[3]
    return out


@pytest.mark.parametrize("seed", range(3))
def test_previous_cost_equals_brute_force(spark, seed):
    rows = _revisions(seed)
    got = previous_cost(spark.createDataFrame(rows, COST_REVISIONS)).collect()
    assert {r["cost_id"]: r["prev_cost"] for r in got} == _brute(rows)


def test_backdated_blocks_agree_with_one_block(spark, data_dir):
    from helpers import bag
    from stockledger.plans.cost_reports import backdated_cost_revisions
    from stockledger.sources.tables import read_table
    costs = read_table(spark, f"{data_dir}/sf0.001", "cost_revisions")
    small = backdated_cost_revisions(costs, block=7).collect()
    whole = backdated_cost_revisions(costs, block=10 ** 12).collect()
    assert small and bag(small) == bag(whole)
