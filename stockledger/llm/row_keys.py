"""Keys that tell rows apart where their own ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.session import scratch_path

ROW_KEY = "_row_key"


def with_row_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with a unique long in ``ROW_KEY``.

    The keys depend on how the rows are read, so they are written to the shared
    folder together with the rows and stay the same however often they are used.
    """
    spark = rows.sparkSession
    keyed = rows.withColumn(ROW_KEY, F.monotonically_increasing_id())
    path = scratch_path(spark, "keyed-rows")
    keyed.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(keyed.schema).parquet(path)
