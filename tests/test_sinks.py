"""Partition rewrites and keyed merges: other partitions survive, reruns change nothing."""

import datetime as dt
import decimal
import uuid

import pytest

from helpers import bag
from stockledger.plans.stock_merge import NEWEST_COUNTS, current_stock, merge_stock_counts
from stockledger.sinks.keyed import read_keyed, upsert
from stockledger.sinks.partitioned import LEDGER_SCHEMA, read_partitions, write_partitions


def ledger_rows(spark, branch, days, gain="1.00"):
    """Made-up ledger rows for the test: two items on the given days of February."""
    rows = [(i, f"B{i}", decimal.Decimal("0"), decimal.Decimal("5"), decimal.Decimal("2"),
             decimal.Decimal("1"), None, None, decimal.Decimal(gain), branch,
             dt.date(2024, 2, d)) for i in (1, 2) for d in days]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


@pytest.mark.parametrize("kind", ["path", "table"])
def test_rewrite_keeps_other_partitions(spark, tmp_path, kind):
    target = str(tmp_path / "ledger") if kind == "path" else f"ledger_{uuid.uuid4().hex[:8]}"
    write_partitions(ledger_rows(spark, "1", [1, 2, 3]), target)
    write_partitions(ledger_rows(spark, "2", [1, 2, 3]), target)
    write_partitions(ledger_rows(spark, "1", [2], gain="9.00"), target)
    once = bag(read_partitions(spark, target).collect())
    write_partitions(ledger_rows(spark, "1", [2], gain="9.00"), target)
    assert bag(read_partitions(spark, target).collect()) == once
    got = read_partitions(spark, target).collect()
    assert len(got) == 12
    gains = {(r["branch"], r["stock_date"].day): r["holding_gain"] for r in got}
    assert gains[("1", 2)] == 9 and gains[("1", 1)] == 1 and gains[("2", 2)] == 1


def test_branch_text_survives_a_path(spark, tmp_path):
    target = str(tmp_path / "ledger")
    write_partitions(ledger_rows(spark, "01", [1]), target)
    assert {r["branch"] for r in read_partitions(spark, target).collect()} == {"01"}


def test_empty_branch_text_stays_text(spark, tmp_path):
    target = str(tmp_path / "ledger")
    write_partitions(ledger_rows(spark, "", [1]), target)
    assert {r["branch"] for r in read_partitions(spark, target).collect()} == {""}
    with pytest.raises(Exception, match="branch is empty text"):  # a catalog table would return null
        write_partitions(ledger_rows(spark, "", [1]), f"ledger_{uuid.uuid4().hex[:8]}")


def test_columns_are_matched_by_name(spark, tmp_path):
    target = str(tmp_path / "ledger")
    df = ledger_rows(spark, "1", [1])
    write_partitions(df.select(*reversed(df.columns)), target)
    assert bag(read_partitions(spark, target).collect()) == bag(df.collect())


def test_refuses_other_partitioning(spark, tmp_path):
    target = str(tmp_path / "other")
    ledger_rows(spark, "1", [1]).write.partitionBy("stock_date").parquet(target)
    with pytest.raises(ValueError):
        write_partitions(ledger_rows(spark, "1", [2]), target)


def test_upsert_keeps_newest_and_is_idempotent(spark, tmp_path):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType()),
                           T.StructField("s", T.StringType())])
    path = str(tmp_path / "keyed")
    upsert(spark.createDataFrame([(1, 1, "a"), (2, 5, "b")], schema), path, ["k"], ["v"], schema)
    upsert(spark.createDataFrame([(1, 3, "c"), (2, 4, "d")], schema), path, ["k"], ["v"], schema)
    upsert(spark.createDataFrame([(1, 3, "c"), (2, 4, "d")], schema), path, ["k"], ["v"], schema)
    assert sorted(tuple(r) for r in read_keyed(spark, path, schema).collect()) == \
        [(1, 3, "c"), (2, 5, "b")]


@pytest.mark.parametrize("cut", [[[0, 1, 2, 3, 4, 5, 6]], [[6, 3], [0, 1, 4], [2, 5]], [[5], [0, 2], [1, 2, 3], [4, 6]]])
def test_stock_count_merge(spark, tmp_path, cut):
    path, d, dec = str(tmp_path / "current"), dt.date, decimal.Decimal
    # Made-up counts: equal rows with different identities count each.
    rows = [(1, d(2024, 1, 2), dec("5"), "1", "a0"), (1, d(2024, 1, 2), None, "1", "a1"),
            (1, d(2024, 1, 2), dec("5"), "1", "a2"), (1, d(2024, 1, 1), dec("9"), "1", "a3"),
            (2, d(2024, 1, 5), dec("7"), "1", "a4"), (2, d(2024, 1, 6), None, "1", "a5"),
            (2, None, dec("7"), "1", "a6")]
    for batch in [*cut, cut[0][:1], cut[0]]:
        merge_stock_counts(spark.createDataFrame([rows[i] for i in batch], NEWEST_COUNTS), path)
    assert sorted(tuple(r) for r in current_stock(spark, path).collect()) == [
        (1, "1", d(2024, 1, 2), dec("5"), 3), (2, "1", d(2024, 1, 6), None, 1)]


def test_refuses_a_table_partitioned_otherwise(spark):
    name = f"other_{uuid.uuid4().hex[:8]}"
    ledger_rows(spark, "1", [1]).write.partitionBy("stock_date").format("parquet").saveAsTable(name)
    with pytest.raises(ValueError):
        write_partitions(ledger_rows(spark, "1", [2]), name)


def test_branch_text_survives_a_table(spark):
    name = f"ledger_{uuid.uuid4().hex[:8]}"
    write_partitions(ledger_rows(spark, "01", [1]), name)
    write_partitions(ledger_rows(spark, "1", [1]), name)
    got = read_partitions(spark, name)
    assert dict(got.dtypes)["branch"] == "string" and dict(got.dtypes)["stock_date"] == "date"
    assert sorted({r["branch"] for r in got.collect()}) == ["01", "1"]


def test_merge_writes_rows_only_to_the_table(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "rows")
    rows = spark.createDataFrame([(1, 1), (2, 1)], "k int, v int")

    def refuse(*_, **__):
        raise AssertionError("rows are written twice")
    monkeypatch.setattr(type(rows), "checkpoint", refuse)
    upsert(rows, table, ["k"], ["v"], rows.schema)
    upsert(rows.where("k = 1").withColumn("v", rows.v + 4), table, ["k"], ["v"], rows.schema)
    assert sorted(map(tuple, read_keyed(spark, table, rows.schema).collect())) == [(1, 5), (2, 1)]
