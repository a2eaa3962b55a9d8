"""Rewrite only the partitions a run produced, in a catalog table or a folder.

A ledger run owns the (branch, stock_date) partitions it writes.  Rewriting
uses dynamic partition overwrite, so every other branch and day survives, and
a rerun with the same arguments leaves the target unchanged.  Columns are
always matched by name, and a target partitioned differently is refused before
anything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("net_movement", T.DecimalType(18, 3)),
    T.StructField("units", T.DecimalType(15, 3)),
    T.StructField("unit_cost", T.DecimalType(15, 4)),
    T.StructField("prev_cost", T.DecimalType(15, 4)),
    T.StructField("wholesale_price", T.DecimalType(15, 4)),
    T.StructField("retail_price", T.DecimalType(15, 4)),
    T.StructField("holding_gain", T.DecimalType(28, 2)),
    T.StructField("branch", T.StringType()),
    T.StructField("stock_date", T.DateType()),
])

LEDGER_PARTITIONS = ("branch", "stock_date")


def is_path(target: str) -> bool:
    """A target containing a slash or a URI scheme is a folder; anything else a table name."""
    return "/" in target or ":" in target


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _folder_partition_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Partition columns of an existing folder table, or None when the folder is empty."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    columns: list[str] = []
    level = hpath
    while True:
        subdirs = [s.getPath() for s in fs.listStatus(level)
                   if s.isDirectory() and "=" in s.getPath().getName()
                   and not s.getPath().getName().startswith(("_", "."))]
        if not subdirs:
            break
        columns.append(subdirs[0].getName().split("=", 1)[0])
        level = subdirs[0]
    if not columns:
        has_data = any(not s.getPath().getName().startswith(("_", "."))
                       for s in fs.listStatus(hpath))
        return [] if has_data else None
    return columns


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_partitions(df: DataFrame, target: str, partition_by: Sequence[str] = LEDGER_PARTITIONS,
                     schema: T.StructType = LEDGER_SCHEMA,
                     expand: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the partitions present in ``df`` at ``target``; keep all others.

    ``target`` is a catalog table name or a folder path.  A missing target is
    created partitioned by ``partition_by``.  The rows are rebalanced on the
    partition columns first, so each partition is written by few tasks and
    adaptive execution splits any partition that is too large.  ``expand`` turns
    compact rows into those to write and deals them out itself.
    """
    spark = df.sparkSession
    parts = list(partition_by)
    if expand is not None:
        df = expand(df)
    if not is_path(target):
        # A catalog table would give an empty partition value back as null.
        df = df.withColumns({c: F.when(F.col(c) == "", F.raise_error(F.lit(f"{c} is empty text")).cast("string"))
                             .otherwise(F.col(c)) for c in parts if isinstance(schema[c].dataType, T.StringType)})
    if is_path(target):
        existing = _folder_partition_columns(spark, target)
        if existing is not None and existing != parts:
            raise ValueError(f"{target} is partitioned by {existing}, not {parts}")
        columns = schema.fieldNames()
    else:
        if spark.catalog.tableExists(target):
            cols = spark.catalog.listColumns(target)
            existing = [c.name for c in cols if c.isPartition]
            if existing != parts:
                raise ValueError(f"{target} is partitioned by {existing}, not {parts}")
            columns = [c.name for c in cols]
        else:
            columns = schema.fieldNames()
    ordered = df.select(*[df[c].cast(schema[c].dataType) if c in schema.fieldNames() else df[c]
                          for c in columns])
    balanced = ordered if expand is not None else ordered.hint("rebalance", *parts)
    if is_path(target):
        (balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(target))
    elif spark.catalog.tableExists(target):
        with _dynamic_overwrite(spark):
            balanced.write.insertInto(target, overwrite=True)
    else:
        balanced.write.format("parquet").partitionBy(*parts).saveAsTable(target)


def clear_partitions(spark: SparkSession, target: str, partitions: Sequence[tuple],
                     partition_by: Sequence[str] = LEDGER_PARTITIONS,
                     schema: T.StructType = LEDGER_SCHEMA) -> None:
    """Replace whole partitions, each given by its values, by no rows.

    Overwriting by rows leaves a partition alone that has none, so this is how a
    day loses its last row.
    """
    own = [f for f in schema.fields if f.name not in partition_by]
    for values in partitions:
        if is_path(target):
            path_of = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
            levels = [path_of.getPartitionPathString(c, str(v)) for c, v in zip(partition_by, values)]
            (spark.createDataFrame([], T.StructType(own)).coalesce(1).write.mode("overwrite")
             .parquet("/".join([target.rstrip("/"), *levels])))
        else:
            escaped = [str(v).replace("\\", "\\\\").replace("'", "\\'") for v in values]
            which = ", ".join(f"{c} = '{v}'" for c, v in zip(partition_by, escaped))
            columns = [c.name for c in spark.catalog.listColumns(target) if not c.isPartition]
            nothing = ", ".join(f"CAST(NULL AS {schema[c].dataType.simpleString()})" for c in columns)
            spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({which}) SELECT {nothing} WHERE false")


def read_partitions(spark: SparkSession, target: str,
                    schema: T.StructType = LEDGER_SCHEMA) -> DataFrame:
    """Read a target back with its declared types, partition columns included."""
    if is_path(target):
        # Folder names hold neither null nor empty text; partition text is never null.
        parts = _folder_partition_columns(spark, target) or []
        rows = spark.read.schema(schema).parquet(target)
        return rows.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                             if f.name in parts and isinstance(f.dataType, T.StringType) else f.name
                             for f in schema.fields])
    return spark.table(target).select(*schema.fieldNames())
