"""Brings a stored cost history up to date from supplier cost files."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.session import ensure_checkpoint_dir
from stockledger.sources.delimited import cost_feed_rows
from stockledger.sources.tables import COST_REVISIONS, read_files

DAY = ["barcode", "effective_date"]
VALUES = ["cost", "wholesale_price", "retail_price"]


def new_revisions(rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Feed rows whose cost or prices the history does not show for their barcode and day.

    Of several rows for one barcode and day the last delivered counts.
    ``corrected_cost_id`` is the revision that a row differs from, if any.
    """
    last = rows.groupBy(*DAY).agg(
        F.max_by(F.struct(*VALUES), F.struct("file_name", "line_no")).alias("new"))
    held = costs.groupBy(*DAY).agg(F.max_by(F.struct("cost_id", *VALUES), "cost_id").alias("held"))
    same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in VALUES))
    return (last.join(held, DAY, "left").where(F.col("held").isNull() | ~same)
            .select(*DAY, "new.*", F.col("held.cost_id").alias("corrected_cost_id")))


def apply_cost_feed(lines: DataFrame, history: str) -> DataFrame:
    """Append what cost-feed ``lines`` add to the revisions in folder ``history``; return it.

    New revisions get ids above all present ones, so they are the ones in force
    on their day.  Applying the same lines again appends nothing, and a load that
    was stopped is finished by running it again.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    costs = read_files(spark, history, "cost_revisions")
    last_id = costs.agg(F.max("cost_id")).first()[0] or 0
    added = (new_revisions(cost_feed_rows(lines), costs)
             .withColumn("cost_id", F.lit(last_id + 1) + F.monotonically_increasing_id())
             .checkpoint(eager=True))  # the ids written and returned must be the same
    (added.withColumn("loaded_at", F.localtimestamp()).select(*COST_REVISIONS.fieldNames())
     .write.mode("append").parquet(history))
    return added.select("cost_id", "effective_date", "barcode", *VALUES, "corrected_cost_id")
