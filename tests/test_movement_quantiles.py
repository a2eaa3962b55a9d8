"""Approximate quantiles stay within their rank error of the exact ones."""

import bisect
import random

from pyspark.sql import functions as F

from stockledger.plans.movement_reports import approx_quantity_quantiles


def test_quantiles_lie_within_one_percent_of_their_rank(spark):
    draw = random.Random(5)
    # Made-up movements: a skewed branch, and one with nulls and a single value.
    values = {"1": [round(draw.expovariate(0.1), 3) for _ in range(5000)], "2": [4.0] * 50}
    rows = [(branch, value, "-1" if i % 3 else "1") for branch, all_ in values.items()
            for i, value in enumerate(all_)] + [("2", None, "1"), ("2", 9.0, "x")]
    movements = (spark.createDataFrame(rows, "branch string, quantity double, multiplier string")
                 .withColumn("quantity", F.col("quantity").cast("decimal(15,3)")))
    got = {r["branch"]: r for r in approx_quantity_quantiles(movements).collect()}
    assert got["1"]["rows"] == 5000 and got["2"]["rows"] == 50
    for branch, all_ in values.items():
        exact = sorted(-v if i % 3 else v for i, v in enumerate(all_))
        for name, q in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            low, high = (f(exact, got[branch][name]) for f in (bisect.bisect_left, bisect.bisect_right))
            assert low <= (q + 0.01) * len(exact) and high >= (q - 0.01) * len(exact)
