"""Domain-free temporal operators built from Spark built-ins.

Spark has no public as-of join, so the look-ups here are compositions of
union, window and equi-join.  Every window is partitioned by a key, and the
rows per key are bounded by the number of distinct dates of that key, which
keeps the sort of one key small even when the key is hot in the raw data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.quantities import day_range


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date,
             name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The range is validated on the driver, so a reversed range fails before any
    job starts.
    """
    s, e = day_range(start, end)
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias(name))


def day_grid(df: DataFrame, start: str | dt.date, end: str | dt.date,
             name: str = "day") -> DataFrame:
    """Repeat every row of ``df`` once per day of the range.

    The days come from a generator on each row rather than a join with a
    calendar table, so the grid is produced where the rows already are, with
    no shuffle and no Cartesian product.
    """
    s, e = day_range(start, end)
    return df.withColumn(name, F.explode(F.sequence(F.lit(s), F.lit(e))))


def next_values(df: DataFrame, values: Sequence[str], by: str | Sequence[str],
                order: Sequence[Column | str], prefix: str = "next_") -> DataFrame:
    """Add the values of the following row of the same key, null on the last row."""
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    return df.select("*", *[F.lead(v).over(w).alias(prefix + v) for v in values])


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order_by: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` (top one per group).

    Spark plans this as a group-limited window, so only the best row of each
    key survives the sort.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(order_by).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def latest_dates_before(left: DataFrame, right: DataFrame, by: str | Sequence[str],
                        left_on: str, right_on: str, strict: bool = True,
                        out: str = "matched_date") -> DataFrame:
    """For each left row, the latest right date of the same key before its date.

    ``strict`` excludes a right date equal to the left date.  Rows whose key is
    null, or without any earlier right date, get a null match.  Computed as a
    union of both sides sorted by key and date, carrying the last right date
    forward, which costs one sort per key instead of pairing every left row with
    the key's whole history.
    """
    keys = _cols(by)
    known = F.col(right_on).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    right_dates = (right.where(known).select(*keys, F.col(right_on).alias("_rd")).distinct()
                   .withColumn("_d", F.col("_rd"))
                   .withColumn("_side", F.lit(1 if strict else 0)))
    left_rows = (left.withColumn("_d", F.col(left_on))
                 .withColumn("_side", F.lit(0 if strict else 1))
                 .withColumn("_rd", F.lit(None).cast("date")))
    both = left_rows.unionByName(right_dates, allowMissingColumns=True)
    w = (Window.partitionBy(*keys).orderBy("_d", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn(out, F.last("_rd", ignorenulls=True).over(w))
    result = carried.where(F.col("_side") == (0 if strict else 1))
    return result.drop("_d", "_side", "_rd")


def asof_join(left: DataFrame, right: DataFrame, by: str | Sequence[str], left_on: str,
              right_on: str, strict: bool = True, how: str = "inner",
              out: str = "matched_date") -> DataFrame:
    """Attach to each left row every right row of the latest earlier date.

    All right rows tied on the matched date are returned, so a left row can
    yield several rows.  ``how="left"`` keeps unmatched left rows with nulls.
    The right columns other than the key and date are attached unchanged.
    """
    keys = _cols(by)
    matched = latest_dates_before(left, right, keys, left_on, right_on, strict, out)
    right_cols = [c for c in right.columns if c not in keys and c != right_on]
    payload = right.select(*[F.col(k).alias("_k_" + k) for k in keys],
                           F.col(right_on).alias("_k_date"),
                           *[F.col(c).alias("_v_" + c) for c in right_cols])
    cond = [F.col(k) == F.col("_k_" + k) for k in keys] + [F.col(out) == F.col("_k_date")]
    joined = matched.join(payload, cond, "inner" if how == "inner" else "left")
    return joined.select(*matched.columns, *[F.col("_v_" + c).alias(c) for c in right_cols])
