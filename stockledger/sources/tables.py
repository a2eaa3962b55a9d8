"""Declared schemas of the input tables and readers that apply them.

Tables are always read with these schemas, never inferred, so a file written
with a drifted type fails loudly instead of changing results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.sinks.partitioned import is_path

ITEM_MASTER = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("linked_flag", T.StringType()),
    T.StructField("section_id", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
    T.StructField("group_id", T.IntegerType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

STOCK_MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("movement_date", T.DateType()),
    T.StructField("quantity", T.DecimalType(15, 3)),
    T.StructField("multiplier", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("scanned_barcode", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

COST_REVISIONS = T.StructType([
    T.StructField("cost_id", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("cost", T.DecimalType(15, 4)),
    T.StructField("wholesale_price", T.DecimalType(15, 4)),
    T.StructField("retail_price", T.DecimalType(15, 4)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STOCK_COUNTS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("stock_date", T.DateType()),
    T.StructField("on_hand", T.DecimalType(15, 3)),
    T.StructField("branch", T.StringType()),
])

COST_FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "item_master": ITEM_MASTER,
    "stock_movements": STOCK_MOVEMENTS,
    "cost_revisions": COST_REVISIONS,
    "stock_counts": STOCK_COUNTS,
    "cost_feed_lines": COST_FEED_LINES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return read_files(spark, f"{folder.rstrip('/')}/{name}.parquet", name)


def read_files(spark: SparkSession, path: str, name: str, branch: str | None = None) -> DataFrame:
    """Read Parquet files with the declared schema of table ``name``.

    Files that lack a declared column are refused, as it would read as null.
    Only ``branch`` may be missing, when the files hold the rows of one branch
    and its name is given.
    """
    schema = SCHEMAS[name]
    found = spark.read.parquet(path).columns
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing == ["branch"] and branch is not None:
        own = T.StructType([f for f in schema.fields if f.name != "branch"])
        return spark.read.schema(own).parquet(path).withColumn("branch", F.lit(branch))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_catalog_table(spark: SparkSession, table: str, name: str, branch: str | None = None,
                       columns: Mapping[str, str] | None = None) -> DataFrame:
    """Read a catalog table as the declared table ``name``.

    ``columns`` maps declared column names to the stored ones where they differ.
    A missing table or column is an error, raised before any row is read.  Only
    ``branch`` may be missing, when the table holds the rows of one branch and its
    name is given.
    """
    columns, schema = dict(columns or {}), SCHEMAS[name]
    unknown = columns.keys() - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"{name} has no column {', '.join(sorted(unknown))} to map to")
    if not spark.catalog.tableExists(table):
        raise ValueError(f"there is no table {table}")
    df = spark.table(table)
    stored = {column.lower() for column in df.columns}
    wanted = {f.name: columns.get(f.name, f.name) for f in schema.fields}
    missing = [column for column in wanted.values() if column.lower() not in stored]
    own_branch = missing == ["branch"] and "branch" not in columns
    if own_branch and branch is None:
        raise ValueError(f"{table} has no column branch, so it only serves a run of one branch")
    if missing and not own_branch:
        raise ValueError(f"{table} has no column {', '.join(missing)}")
    return df.select([(F.lit(branch) if own_branch and f.name == "branch" else F.col(f"`{wanted[f.name]}`"))
                      .cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """The four ledger inputs and the raw supplier cost feed, each read when first used."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    @cached_property
    def items(self) -> DataFrame:
        return self._read("item_master")

    @cached_property
    def movements(self) -> DataFrame:
        return self._read("stock_movements")

    @cached_property
    def costs(self) -> DataFrame:
        return self._read("cost_revisions")

    @cached_property
    def counts(self) -> DataFrame:
        return self._read("stock_counts")

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self._read("cost_feed_lines")

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(lambda name: read_table(spark, folder, name))

    @classmethod
    def from_sources(cls, spark: SparkSession, sources: Mapping[str, str], branch: str | None = None,
                     columns: Mapping[str, Mapping[str, str]] | None = None) -> "Tables":
        """Tables that stand in different places.

        ``sources`` has a path or catalog table by declared table name, ``columns``
        the column mappings of catalog tables.  Counts without a column ``branch``
        are those of ``branch``.
        """
        def read(name: str) -> DataFrame:
            if name not in sources:
                raise ValueError(f"no source is given for {name}")
            own = branch if name == "stock_counts" else None
            mapping = (columns or {}).get(name)
            if not is_path(sources[name]):
                return read_catalog_table(spark, sources[name], name, own, mapping)
            if mapping:
                raise ValueError(f"columns of files are not mapped, but {name} is read from {sources[name]}")
            return read_files(spark, sources[name], name, own)

        return cls(read)
