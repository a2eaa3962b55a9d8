"""Keyed tables kept up to date by upserts, without a transactional table format.

A keyed table is a Parquet folder partitioned by a bucket computed from its
key: a hash of the key by default, or a caller's expression such as the day of
a date key, so that a batch of recent rows touches only recent buckets.  An
upsert reads only the buckets its rows touch, resolves every key among the
stored and the new rows, and rewrites just those buckets with dynamic partition
overwrite, which replaces files only once all new ones are written.  Resolution
rules are idempotent, so applying the same rows twice, or replaying a batch
after a failure, leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.sinks.partitioned import _fs

BUCKET = "_bucket"
BEFORE = "_before"


def bucket_of(keys: Sequence[str], buckets: int, bucket: Column | None = None) -> Column:
    """The bucket of a key: ``bucket`` (a function of the key columns) or a hash."""
    if bucket is not None:
        return bucket.cast("int")
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and any(
        s.getPath().getName().startswith(BUCKET + "=") for s in fs.listStatus(hpath))


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a keyed table (without the bucket column)."""
    full = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def _stored(spark: SparkSession, path: str, schema: T.StructType,
            touched: list[int]) -> DataFrame:
    """Stored rows of the touched buckets, read with partition pruning on the bucket column."""
    full = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).where(F.col(BUCKET).isin(touched))


def _touched(rows: DataFrame, keys: Sequence[str], buckets: int,
             bucket: Column | None = None) -> tuple[DataFrame, list[int]]:
    tagged = rows.withColumn(BUCKET, bucket_of(keys, buckets, bucket))
    # Only the distinct bucket numbers of the batch reach the driver: at most
    # ``buckets`` hashes, or the days a batch touches.
    touched = sorted(r[0] for r in tagged.select(BUCKET).distinct().collect())
    return tagged, touched


def merge(rows: DataFrame, path: str, keys: Sequence[str], schema: T.StructType,
          resolve: Callable[[DataFrame], DataFrame], buckets: int = 64,
          bucket: Column | None = None) -> None:
    """Merge ``rows`` into the keyed table at ``path`` with a resolution rule.

    ``resolve`` receives the stored rows of the touched buckets together with
    the new rows (all with the table's columns) and returns one row per key.
    It must be idempotent: resolving a row set that already contains its own
    result must give that result again.
    """
    spark = rows.sparkSession
    names = schema.fieldNames()
    rows = rows.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in names])
    if _exists(spark, path):
        tagged, touched = _touched(rows, keys, buckets, bucket)
        if not touched:
            return
        rows = _stored(spark, path, schema, touched).unionByName(tagged).drop(BUCKET)
    resolved = resolve(rows).select(*names).withColumn(BUCKET, bucket_of(keys, buckets, bucket))
    # Rebalancing splits the buckets that are too large for one task.
    (resolved.hint("rebalance", BUCKET).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))


def best_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool = True) -> DataFrame:
    """Per key, the greatest (``newest``) or smallest row by ``order``, then its other columns.

    The comparison is an aggregate, so copies of a key meet before any shuffle.
    """
    values = [*order, *(c for c in rows.columns if c not in keys and c not in order)]
    best = (F.max if newest else F.min)(F.struct(*values)).alias("_best")
    return (rows.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("_best." + c).alias(c) for c in values]))


def upsert(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
           schema: T.StructType, newest: bool = True, buckets: int = 64,
           bucket: Column | None = None) -> None:
    """Merge ``rows`` keeping, per key, the greatest (``newest``) or smallest row.

    Rows compare by the tuple of ``order`` columns, then the other columns, so
    the choice is the same on every run.
    """
    def pick(candidates: DataFrame) -> DataFrame:
        return best_rows(candidates, keys, order, newest)

    merge(rows, path, keys, schema, pick, buckets, bucket)


def accumulate(rows: DataFrame, path: str, keys: Sequence[str], totals: Mapping[str, Callable],
               schema: T.StructType, version: str, batch_id: int, buckets: int = 64,
               bucket: Column | None = None) -> None:
    """Add a numbered batch of rows to the totals stored per key.

    ``totals`` names the aggregate (sum, min or max) that adds to each column.  A
    row keeps the number of its last batch in column ``version``, and its totals
    before that batch: a batch that is replayed starts from those, so it counts once.
    """
    before = T.StructType([schema[c] for c in totals])
    stored, replayed = F.col(BEFORE).isNotNull(), F.col(version) == batch_id

    def add(candidates: DataFrame) -> DataFrame:
        parts = {c: F.when(stored & replayed, F.col(BEFORE)[c]).otherwise(F.col(c)) for c in totals}
        sums = candidates.groupBy(*keys).agg(
            F.max(version).alias(version), *(how(parts[c]).alias(c) for c, how in totals.items()),
            *(how(F.when(stored, parts[c])).alias(f"{BEFORE}_{c}") for c, how in totals.items()))
        return sums.withColumn(BEFORE, F.struct(*(F.col(f"{BEFORE}_{c}").cast(schema[c].dataType).alias(c)
                                                  for c in totals)))

    rows = rows.withColumns({version: F.lit(batch_id), BEFORE: F.lit(None).cast(before)})
    merge(rows, path, keys, T.StructType([*schema.fields, T.StructField(BEFORE, before)]), add, buckets, bucket)


def append_new_keys(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                    schema: T.StructType, buckets: int = 64) -> None:
    """Append, per key not yet stored, the row with the smallest ``order`` tuple.

    Stored keys are never rewritten, so the first version of a key is kept for
    good; a replayed batch finds its keys stored and appends nothing.
    """
    spark = rows.sparkSession
    names = schema.fieldNames()
    rows = rows.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in names])
    rest = [c for c in names if c not in keys and c not in order]
    first = (rows.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
             .select(*keys, *[F.col("_first." + c).alias(c) for c in order + rest])
             .select(*names))
    tagged, touched = _touched(first, keys, buckets)
    if not touched:
        return
    stored = _stored(spark, path, schema, touched).select(*keys, BUCKET)
    fresh = tagged.join(stored, [*keys, BUCKET], "left_anti")
    fresh.hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(path)
