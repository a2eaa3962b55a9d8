"""Merge stock counts into a current-stock table: one row per item and branch.

Every count row has an identity, such as its file and its place there.  The table
keeps the count rows of each item's newest date under their identities, so rows
that are merged twice count once and equal rows with different identities count
each, however the rows are cut into batches.  Reading it sums them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.sinks.keyed import merge, read_keyed
from stockledger.sources.tables import STOCK_COUNTS

KEY = ["item_id", "branch"]
ROW_ID = "row_id"

NEWEST_COUNTS = T.StructType([*STOCK_COUNTS.fields, T.StructField(ROW_ID, T.StringType())])


def with_row_ids(counts: DataFrame) -> DataFrame:
    """Name the rows of a DataFrame read from files by file and position."""
    return counts.select("*", F.concat_ws("#", "_metadata.file_path",
                                          F.col("_metadata.row_index").cast("string")).alias(ROW_ID))


def _newest(rows: DataFrame) -> DataFrame:
    """The rows of each key's newest date; keys are reduced before they meet their rows."""
    dates = rows.groupBy(*KEY).agg(F.max("stock_date").alias("stock_date"))
    return rows.join(dates, [*KEY, "stock_date"], "left_semi")


def merge_stock_counts(counts: DataFrame, table: str, buckets: int = 64) -> None:
    """Merge ``stock_counts`` rows with a ``row_id`` into the current-stock table at ``table``.

    Rows lacking an item, branch or date are ignored.
    """
    rows = counts.where(F.col("item_id").isNotNull() & F.col("branch").isNotNull()
                        & F.col("stock_date").isNotNull())
    # Buckets follow the whole identity, so the copies of a busy key spread over all of them.
    merge(_newest(rows), table, [*KEY, ROW_ID], NEWEST_COUNTS,
          lambda candidates: _newest(candidates.dropDuplicates([*KEY, ROW_ID])), buckets)


def current_stock(spark: SparkSession, table: str) -> DataFrame:
    """Newest count date per item and branch, a count of that date and its number of rows."""
    per_date = (read_keyed(spark, table, NEWEST_COUNTS).groupBy(*KEY, "stock_date")
                .agg(F.max("on_hand").alias("on_hand"), F.count(F.lit(1)).alias("count_rows")))
    newest = F.max_by(F.struct("stock_date", "on_hand", "count_rows"), "stock_date").alias("newest")
    return per_date.groupBy(*KEY).agg(newest).select(*KEY, "newest.*")
