"""Structured Streaming jobs that keep running figures up to date as rows arrive.

Each job reads a stream (any streaming DataFrame with the table's schema, such
as a folder of Parquet files that keeps receiving new files), transforms it
with built-in operators, and writes every micro-batch into a keyed table
(:mod:`stockledger.sinks.keyed`) from ``foreachBatch``.  The checkpoint folder
records which batches were committed: after a stop the query resumes at the
first uncommitted batch, and because every keyed write is idempotent a batch
that is replayed after a failure leaves the table as one run would.

No watermark ever drops a row: a movement loaded weeks after its day still
updates that day.  Totals per item and day are kept in the keyed table alone, so
memory does not grow with the history.  Load windows, one per branch and hour,
live in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockledger.functions.quantities import signed_quantity
from stockledger.sinks.keyed import accumulate, append_new_keys, read_keyed, upsert
from stockledger.sources.tables import STOCK_MOVEMENTS

VERSION = "_batch"

NET_TABLE = T.StructType([
    T.StructField("branch", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("movement_date", T.DateType()),
    T.StructField("net", T.DecimalType(38, 3)),
    T.StructField("movement_rows", T.LongType()),
    T.StructField(VERSION, T.LongType()),
])

LATEST_COST_TABLE = T.StructType([
    T.StructField("barcode", T.StringType()),
    T.StructField("cost_id", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("cost", T.DecimalType(15, 4)),
    T.StructField("wholesale_price", T.DecimalType(15, 4)),
    T.StructField("retail_price", T.DecimalType(15, 4)),
])

LOAD_WINDOW_TABLE = T.StructType([
    T.StructField("branch", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("oldest_movement_date", T.DateType()),
    T.StructField(VERSION, T.LongType()),
])

COUNTED_DAYS_TABLE = T.StructType([
    T.StructField("branch", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("movement_date", T.DateType()),
    T.StructField("movement_rows", T.LongType()),
    T.StructField("first_loaded_at", T.TimestampNTZType()),
    T.StructField("counted", T.BooleanType()),
    T.StructField(VERSION, T.LongType()),
])

MOVEMENT_TABLE = STOCK_MOVEMENTS


def _run(frame, sink, checkpoint: str, mode: str, once: bool) -> StreamingQuery:
    writer = (frame.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def movement_net_stream(movements: DataFrame, table: str, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Net signed quantity and row count per branch, item and movement day.

    Each micro-batch is added to the stored totals of its keys.  The table is
    bucketed by movement day, so a batch rewrites only the days it updated: the
    arrival days and the few weeks of late rows before them.
    """
    known = movements.where(F.col("item_id").isNotNull() & F.col("movement_date").isNotNull())
    rows = known.select("branch", "item_id", "movement_date", signed_quantity().alias("net"),
                        F.lit(1).alias("movement_rows"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        accumulate(batch, table, ["branch", "item_id", "movement_date"], {"net": F.sum, "movement_rows": F.sum},
                   NET_TABLE, VERSION, batch_id, bucket=F.unix_date("movement_date"))

    return _run(rows, sink, checkpoint, "append", once)


def movement_first_arrivals(movements: DataFrame, table: str, checkpoint: str,
                            once: bool = True, buckets: int = 64) -> StreamingQuery:
    """Pass each movement id on once: its first arrival, by smallest ``loaded_at``.

    Within a batch the earliest copy of an id wins; ids already stored are
    never appended again, so later re-sends and replayed batches add nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(batch, table, ["movement_id"], ["loaded_at"], MOVEMENT_TABLE,
                        buckets=buckets)

    return _run(movements, sink, checkpoint, "append", once)


def latest_cost_stream(costs: DataFrame, table: str, checkpoint: str,
                       once: bool = True, buckets: int = 64) -> StreamingQuery:
    """Newest price record per barcode: greatest effective date, then greatest id.

    Each batch is merged by comparing (effective_date, cost_id), so a
    back-dated revision arriving late never replaces a later-dated one and the
    result does not depend on arrival order.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("barcode").isNotNull())
        upsert(rows, table, ["barcode"], ["effective_date", "cost_id"], LATEST_COST_TABLE,
               newest=True, buckets=buckets)

    return _run(costs, sink, checkpoint, "append", once)


def movement_load_window_stream(movements: DataFrame, table: str, checkpoint: str,
                                once: bool = True, late_days: int = 2, buckets: int = 8) -> StreamingQuery:
    """Rows loaded per branch and one-hour window of arrival time.

    Counts are kept per window in the state store and emitted in update mode;
    a window receiving rows in a later batch is simply restated.
    """
    late = (F.col("movement_date").isNotNull()
            & (F.datediff(F.to_date("loaded_at"), F.col("movement_date")) >= late_days))
    windows = (movements
               .groupBy("branch", F.window("loaded_at", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("loaded_rows"),
                    F.count(F.when(late, 1)).alias("late_rows"),
                    F.min("movement_date").alias("oldest_movement_date"))
               .select("branch", F.col("w.start").alias("window_start"), "loaded_rows",
                       "late_rows", "oldest_movement_date"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.withColumn(VERSION, F.lit(batch_id).cast("long")), table,
               ["branch", "window_start"], [VERSION], LOAD_WINDOW_TABLE, buckets=buckets)

    return _run(windows, sink, checkpoint, "update", once)


def counted_days_stream(movements: DataFrame, counts: DataFrame, table: str, checkpoint: str,
                        once: bool = True, buckets: int = 16) -> StreamingQuery:
    """Keep per branch, item and day how many movements it has and whether its stock was counted.

    Both streams add to the same stored days, so a day's movements and its count may
    arrive in any order and any time apart, and no row is dropped as late.
    """
    key = ["branch", "item_id", "movement_date"]
    moved = movements.select(*key, F.lit(1).alias("movement_rows"), F.col("loaded_at").alias("first_loaded_at"),
                             F.lit(False).alias("counted"))
    counted = counts.select("branch", "item_id", F.col("stock_date").alias("movement_date"),
                            F.lit(0).alias("movement_rows"),
                            F.lit(None).cast("timestamp_ntz").alias("first_loaded_at"), F.lit(True).alias("counted"))
    known = F.col("item_id").isNotNull() & F.col("movement_date").isNotNull()

    def sink(batch: DataFrame, batch_id: int) -> None:
        accumulate(batch, table, key, {"movement_rows": F.sum, "first_loaded_at": F.min, "counted": F.max},
                   COUNTED_DAYS_TABLE, VERSION, batch_id, buckets)

    return _run(moved.unionByName(counted).where(known), sink, checkpoint, "append", once)


def uncounted_movements(spark: SparkSession, table: str) -> DataFrame:
    """Moved days that still wait for a stock count, which the ledger leaves out."""
    waiting = (F.col("movement_rows") > 0) & ~F.col("counted")
    return read_keyed(spark, table, COUNTED_DAYS_TABLE).where(waiting).drop("counted", VERSION)
