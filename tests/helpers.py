"""Shared helpers: small typed DataFrames from text, and multiset comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from stockledger.sources.tables import COST_REVISIONS, ITEM_MASTER, STOCK_COUNTS, STOCK_MOVEMENTS


def _value(text: str, dtype):
    if text == "" or text == "NULL":
        return None
    name = dtype.typeName()
    if name == "long" or name == "integer":
        return int(text)
    if name == "decimal":
        return decimal.Decimal(text)
    if name == "date":
        return dt.date.fromisoformat(text)
    if name == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    return text


def frame(spark: SparkSession, schema, csv: str) -> DataFrame:
    """A DataFrame of ``schema`` from comma-separated text whose header names some columns."""
    lines = [line for line in csv.strip().splitlines() if line.strip()]
    header = lines[0].split(",")
    rows = []
    for line in lines[1:]:
        cells = dict(zip(header, line.split(",")))
        rows.append(tuple(_value(cells[f.name], f.dataType) if f.name in cells else None
                          for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def items(spark, csv):
    return frame(spark, ITEM_MASTER, csv)


def movements(spark, csv):
    return frame(spark, STOCK_MOVEMENTS, csv)


def costs(spark, csv):
    return frame(spark, COST_REVISIONS, csv)


def counts(spark, csv):
    return frame(spark, STOCK_COUNTS, csv)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() + 0
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)
