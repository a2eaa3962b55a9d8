"""Streaming jobs over a folder of arriving files built by the test."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

import helpers
from stockledger.sinks.keyed import read_keyed
from stockledger.sources.tables import COST_REVISIONS, STOCK_COUNTS, STOCK_MOVEMENTS
from stockledger.streaming import feeds

T0 = dt.datetime(2024, 3, 1, 8, 0)


def mv(mid, item, day, qty, mult, minutes, branch="1"):
    return (mid, item, dt.date(2024, 3, day) if day else None,
            decimal.Decimal(qty) if qty is not None else None, mult, branch, None,
            T0 + dt.timedelta(minutes=minutes))


# Made-up movement arrivals for the test, in three batches.
BATCHES = [
    [mv(1, 10, 1, "2", "-1", 0), mv(2, 10, 1, "3", "1", 5), mv(3, 11, 1, "1", "x", 6)],
    [mv(1, 10, 1, "2", "-1", 70), mv(4, 10, 1, "4", "-1", 75), mv(5, None, 1, "1", "1", 80)],
    # A late movement for the first day, and a corrected re-send of id 2.
    [mv(6, 10, 1, "1", "1", 200), mv(2, 10, 1, "30", "1", 210), mv(7, 11, None, "1", "1", 220)],
]


def _write(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_net_stream_counts_every_row_once(spark, tmp_path):
    src = str(tmp_path / "in")
    _write(spark, src, BATCHES, STOCK_MOVEMENTS)
    table, cp = str(tmp_path / "net"), str(tmp_path / "cp")
    feeds.movement_net_stream(_stream(spark, src, STOCK_MOVEMENTS), table, cp).awaitTermination()
    # Restarting from the checkpoint finds nothing new and changes nothing.
    feeds.movement_net_stream(_stream(spark, src, STOCK_MOVEMENTS), table, cp).awaitTermination()
    got = {(r["item_id"], r["movement_date"]): (r["net"], r["movement_rows"])
           for r in read_keyed(spark, table, feeds.NET_TABLE).collect()}
    assert got[(10, dt.date(2024, 3, 1))] == (decimal.Decimal("-2") + 3 - 2 - 4 + 1 + 30, 6)
    assert got[(11, dt.date(2024, 3, 1))] == (None, 1)
    assert len(got) == 2


def test_first_arrival_per_id(spark, tmp_path):
    src = str(tmp_path / "in")
    _write(spark, src, BATCHES, STOCK_MOVEMENTS)
    table, cp = str(tmp_path / "first"), str(tmp_path / "cp")
    feeds.movement_first_arrivals(_stream(spark, src, STOCK_MOVEMENTS), table, cp).awaitTermination()
    rows = read_keyed(spark, table, STOCK_MOVEMENTS).collect()
    by_id = {r["movement_id"]: r for r in rows}
    assert len(rows) == 7 == len(by_id)
    assert by_id[2]["quantity"] == 3 and by_id[1]["loaded_at"] == T0


def test_latest_cost_ignores_late_backdated_revision(spark, tmp_path):
    d, dec = dt.date, decimal.Decimal
    rows = [[(1, d(2024, 1, 5), "A", dec("10"), None, None, T0)],
            [(2, d(2024, 1, 9), "A", dec("12"), None, None, T0 + dt.timedelta(days=1))],
            [(3, d(2024, 1, 7), "A", dec("11"), None, None, T0 + dt.timedelta(days=2)),
             (4, d(2024, 1, 1), None, dec("1"), None, None, T0 + dt.timedelta(days=2))]]
    src = str(tmp_path / "in")
    _write(spark, src, rows, COST_REVISIONS)
    table, cp = str(tmp_path / "latest"), str(tmp_path / "cp")
    feeds.latest_cost_stream(_stream(spark, src, COST_REVISIONS), table, cp).awaitTermination()
    got = read_keyed(spark, table, feeds.LATEST_COST_TABLE).collect()
    assert [(r["barcode"], r["cost_id"]) for r in got] == [("A", 2)]


def test_load_windows(spark, tmp_path):
    src = str(tmp_path / "in")
    _write(spark, src, BATCHES, STOCK_MOVEMENTS)
    table, cp = str(tmp_path / "win"), str(tmp_path / "cp")
    feeds.movement_load_window_stream(_stream(spark, src, STOCK_MOVEMENTS), table,
                                      cp).awaitTermination()
    got = {r["window_start"]: r["loaded_rows"]
           for r in read_keyed(spark, table, feeds.LOAD_WINDOW_TABLE).collect()}
    assert got == {T0: 3, T0 + dt.timedelta(hours=1): 3, T0 + dt.timedelta(hours=3): 3}
    total = read_keyed(spark, table, feeds.LOAD_WINDOW_TABLE).agg(F.sum("loaded_rows")).first()[0]
    assert total == 9


def test_first_arrivals_resume_without_repeating_ids(spark, tmp_path):
    src = str(tmp_path / "in")
    table, cp = str(tmp_path / "first"), str(tmp_path / "cp")
    _write(spark, src, BATCHES[:2], STOCK_MOVEMENTS)
    feeds.movement_first_arrivals(_stream(spark, src, STOCK_MOVEMENTS), table, cp).awaitTermination()
    _write(spark, src, BATCHES[2:], STOCK_MOVEMENTS)
    feeds.movement_first_arrivals(_stream(spark, src, STOCK_MOVEMENTS), table, cp).awaitTermination()
    rows = read_keyed(spark, table, STOCK_MOVEMENTS).collect()
    assert len(rows) == len({r["movement_id"] for r in rows}) == 7
    assert {r["movement_id"]: r["quantity"] for r in rows}[2] == 3


def test_movement_table_upsert(spark, tmp_path):
    from stockledger.plans.movement_reports import merge_movements
    table = str(tmp_path / "clean")
    later = [mv(2, 10, 1, "30", "1", 210), mv(1, 10, 1, "2", "-1", 0)]
    merge_movements(spark.createDataFrame(later, STOCK_MOVEMENTS), table)
    merge_movements(spark.createDataFrame(BATCHES[0], STOCK_MOVEMENTS), table)
    once = sorted(tuple(r) for r in read_keyed(spark, table, STOCK_MOVEMENTS).collect())
    merge_movements(spark.createDataFrame(BATCHES[0], STOCK_MOVEMENTS), table)
    again = sorted(tuple(r) for r in read_keyed(spark, table, STOCK_MOVEMENTS).collect())
    assert once == again
    by_id = {r[0]: r for r in again}
    assert by_id[2][3] == decimal.Decimal("30") and sorted(by_id) == [1, 2, 3]


def test_net_stream_resumes_midway(spark, tmp_path):
    src = str(tmp_path / "in")
    table, cp = str(tmp_path / "net"), str(tmp_path / "cp")
    _write(spark, src, BATCHES[:1], STOCK_MOVEMENTS)
    feeds.movement_net_stream(_stream(spark, src, STOCK_MOVEMENTS), table, cp).awaitTermination()
    _write(spark, src, BATCHES[1:], STOCK_MOVEMENTS)
    feeds.movement_net_stream(_stream(spark, src, STOCK_MOVEMENTS), table, cp).awaitTermination()
    got = {(r["item_id"], r["movement_date"]): (r["net"], r["movement_rows"])
           for r in read_keyed(spark, table, feeds.NET_TABLE).collect()}
    assert got[(10, dt.date(2024, 3, 1))] == (decimal.Decimal("26"), 6)


def test_latest_cost_stream_resumes(spark, tmp_path):
    d, dec = dt.date, decimal.Decimal
    first = [[(1, d(2024, 1, 5), "A", dec("10"), None, None, T0)]]
    later = [[(2, d(2024, 1, 3), "A", dec("9"), None, None, T0 + dt.timedelta(days=1)),
              (3, d(2024, 1, 6), "B", dec("4"), None, None, T0 + dt.timedelta(days=1))]]
    src = str(tmp_path / "in")
    table, cp = str(tmp_path / "latest"), str(tmp_path / "cp")
    _write(spark, src, first, COST_REVISIONS)
    feeds.latest_cost_stream(_stream(spark, src, COST_REVISIONS), table, cp).awaitTermination()
    _write(spark, src, later, COST_REVISIONS)
    feeds.latest_cost_stream(_stream(spark, src, COST_REVISIONS), table, cp).awaitTermination()
    got = {r["barcode"]: r["cost_id"] for r in read_keyed(spark, table, feeds.LATEST_COST_TABLE).collect()}
    assert got == {"A": 1, "B": 3}


def test_uncounted_movements_wait_for_their_count(spark, tmp_path):
    """Made-up movements and counts in both orders, over several runs of the stream."""
    table, cp = str(tmp_path / "days"), str(tmp_path / "cp")
    moves, stock = str(tmp_path / "moves"), str(tmp_path / "stock")
    arrivals = [
        ("1,5,2024-01-01,1,1,1,2024-01-02 00:00:00\n2,6,2024-01-01,1,1,1,2024-01-03 00:00:00", "6,2024-01-02,3,1"),
        ("2,6,2024-01-01,1,1,1,2024-01-01 00:00:00\n3,6,2024-01-02,1,1,1,2024-01-03 00:00:00", "5,2024-01-01,,1"),
        ("4,,2024-01-02,1,1,1,2024-01-03 00:00:00\n5,5,2024-01-01,1,1,2,2024-01-03 00:00:00", "9,2024-01-01,1,1"),
    ]
    for moved, counted in arrivals:
        header = "movement_id,item_id,movement_date,quantity,multiplier,branch,loaded_at\n"
        helpers.movements(spark, header + moved).write.mode("append").parquet(moves)
        helpers.counts(spark, "item_id,stock_date,on_hand,branch\n" + counted).write.mode("append").parquet(stock)
        feeds.counted_days_stream(spark.readStream.schema(STOCK_MOVEMENTS).parquet(moves),
                                  spark.readStream.schema(STOCK_COUNTS).parquet(stock), table, cp).awaitTermination()
    got = {(r.branch, r.item_id, r.movement_date.day): (r.movement_rows, r.first_loaded_at.day)
           for r in feeds.uncounted_movements(spark, table).collect()}
    assert got == {("1", 6, 1): (2, 1), ("2", 5, 1): (1, 3)}


def test_replayed_batch_counts_once(spark, tmp_path):
    """A batch that was stored but not yet committed arrives again under its number."""
    from stockledger.sinks.keyed import accumulate
    table, key = str(tmp_path / "net"), ["branch", "item_id", "movement_date"]
    day = dt.date(2024, 3, 1)
    first, second = [("1", 10, day, 2, 1), ("1", 11, day, None, 1)], [("1", 10, day, 5, 1), ("1", 12, day, 7, 1)]
    for number, rows in enumerate([first, second, second]):
        accumulate(spark.createDataFrame(rows, "branch string, item_id long, movement_date date, net int, "
                                               "movement_rows int"),
                   table, key, {"net": F.sum, "movement_rows": F.sum}, feeds.NET_TABLE, feeds.VERSION, min(number, 1))
    got = {r.item_id: (r.net, r.movement_rows) for r in read_keyed(spark, table, feeds.NET_TABLE).collect()}
    assert got == {10: (7, 2), 11: (None, 1), 12: (7, 1)}


def test_item_days_are_totalled_without_streaming_state(spark, tmp_path):
    src, stock = str(tmp_path / "in"), str(tmp_path / "stock")
    _write(spark, src, BATCHES, STOCK_MOVEMENTS)
    _write(spark, stock, [[(10, dt.date(2024, 3, 1), decimal.Decimal(4), "1")]], STOCK_COUNTS)
    moves, counts = _stream(spark, src, STOCK_MOVEMENTS), _stream(spark, stock, STOCK_COUNTS)
    for name, start in (("net", lambda *to: feeds.movement_net_stream(moves, *to)),
                        ("days", lambda *to: feeds.counted_days_stream(moves, counts, *to))):
        query = start(str(tmp_path / name), str(tmp_path / f"{name}-cp"))
        query.awaitTermination()
        assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)
