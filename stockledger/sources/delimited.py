"""Delimited text files: a quick typed preview scan and the supplier cost-feed loader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.sinks.partitioned import clear_partitions, read_partitions, write_partitions


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = "|",
                   header: bool = True) -> DataFrame:
    """Read delimited text files with a header row, inferring column types.

    Meant for looking at a new file; loaders of known feeds declare their
    schema instead (see :func:`load_cost_feed`).
    """
    return spark.read.csv(paths if isinstance(paths, str) else list(paths), sep=sep,
                          header=header, inferSchema=True)


# The header line of a supplier cost file.
COST_FEED_HEADER = "barcode|effective_date|cost|wholesale_price|retail_price|supplier_ref"

COST_FEED_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("cost", T.DecimalType(15, 4)),
    T.StructField("wholesale_price", T.DecimalType(15, 4)),
    T.StructField("retail_price", T.DecimalType(15, 4)),
    T.StructField("supplier_ref", T.StringType()),
])

COST_FEED_QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

_DECIMAL = r"^[0-9]+([.][0-9]+)?\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FIELD_END = "\0"


def _fields(line: Column) -> Column:
    """Split on pipes outside double quotes and drop the quotes.

    A pipe is outside when an even number of quotes comes before it, so a lone
    quote in the last field splits nothing wrongly.
    """
    marked = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit("|"), F.lit(_FIELD_END))).otherwise(part))
    return F.split(F.array_join(marked, ""), _FIELD_END, -1)


def _amount(field: Column) -> Column:
    return F.when(field.rlike(_DECIMAL), field.try_cast("decimal(15,4)"))


def parse_cost_feed(lines: DataFrame) -> DataFrame:
    """Parse raw cost-feed lines into typed fields and a validity reason.

    Returns one row per non-empty line after the header, with the typed columns
    of :data:`COST_FEED_ROWS` plus ``line`` and ``reason`` (null when valid).
    Every step is a built-in expression on one line, so files of any size
    parse in parallel without gathering a file in one place.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "[ \r]+$", "")
    body = (lines.where(F.col("line_no") != 1).withColumn("clean", text)
            .where(F.col("clean") != ""))
    parsed = body.withColumn("f", _fields(F.col("clean"))).withColumn("n", F.size("f"))
    f = [F.get(F.col("f"), i) for i in range(6)]
    day = F.when(f[1].rlike(_ISO_DAY), F.try_to_date(f[1], "yyyy-MM-dd"))
    optional = [F.when(x == "", F.lit(None)).otherwise(_amount(x)) for x in (f[3], f[4])]
    optional_ok = [(x == "") | _amount(x).isNotNull() for x in (f[3], f[4])]
    reason = (F.when(F.col("n") != 6, F.concat(F.lit("expected 6 fields, got "), F.col("n")))
              .when(~f[0].rlike(r"^[0-9]{13}\z"), F.lit("barcode is not 13 digits"))
              .when(day.isNull(), F.lit("effective_date is not a yyyy-mm-dd day"))
              .when(_amount(f[2]).isNull(), F.lit("cost is not a non-negative decimal"))
              .when(~optional_ok[0], F.lit("wholesale_price is not a non-negative decimal"))
              .when(~optional_ok[1], F.lit("retail_price is not a non-negative decimal")))
    return parsed.select(
        "file_name", "line_no", "line",
        f[0].alias("barcode"), day.alias("effective_date"), _amount(f[2]).alias("cost"),
        optional[0].alias("wholesale_price"), optional[1].alias("retail_price"),
        f[5].alias("supplier_ref"), reason.alias("reason"))


def cost_feed_rows(lines: DataFrame) -> DataFrame:
    """Valid cost-feed lines as typed cost rows keyed by file and line number."""
    parsed = parse_cost_feed(lines)
    return parsed.where(F.col("reason").isNull()).select(*COST_FEED_ROWS.fieldNames())


def cost_feed_quarantine(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header that failed a check, with the reason."""
    parsed = parse_cost_feed(lines)
    return parsed.where(F.col("reason").isNotNull()).select(*COST_FEED_QUARANTINE.fieldNames())


def read_cost_feed_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of delivered feed files, with file name and 1-based line number.

    Files are read as plain text (a declared one-column schema, nothing
    inferred).  Each file is read whole by one task so that line numbers are
    positions in the file; a feed file holds at most a few hundred lines.
    """
    raw = (spark.read.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
           .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                   F.split(F.col("value"), "\n", -1).alias("lines")))
    lines = raw.select("file_name", F.posexplode("lines").alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def load_cost_feed(lines: DataFrame, rows_target: str, quarantine_target: str) -> None:
    """Write valid rows and quarantined lines, each partitioned by file name.

    Each delivered file owns its partition in both outputs, so loading the same
    file again replaces its partitions with identical content.  A corrected file
    that has no bad lines left, or no good ones, loses the ones it had.
    """
    spark = lines.sparkSession
    files = lines.select("file_name").distinct()
    parsed = parse_cost_feed(lines).cache()
    try:
        for kind, target, schema in ((F.col("reason").isNull(), rows_target, COST_FEED_ROWS),
                                     (F.col("reason").isNotNull(), quarantine_target, COST_FEED_QUARANTINE)):
            rows = parsed.where(kind).select(*schema.fieldNames())
            write_partitions(rows, target, ["file_name"], schema)
            stale = (read_partitions(spark, target, schema).select("file_name").distinct()
                     .join(files, "file_name", "left_semi").join(rows, "file_name", "left_anti"))
            clear_partitions(spark, target, [tuple(r) for r in stale.collect()], ["file_name"], schema)
    finally:
        parsed.unpersist()
