"""Parsing supplier cost files: valid lines become rows, the rest is quarantined."""

import datetime as dt
import decimal

from stockledger.sources.delimited import (
    COST_FEED_HEADER,
    cost_feed_quarantine,
    cost_feed_rows,
    load_cost_feed,
    read_cost_feed_files,
    scan_delimited,
)
from stockledger.sinks.partitioned import read_partitions
from stockledger.sources.delimited import COST_FEED_QUARANTINE, COST_FEED_ROWS

# Made-up feed lines for the test, one per rule.
LINES = [
    "\ufeff" + COST_FEED_HEADER,
    "7700000000017|2024-10-10|375.2527|469.0659|600.4044|ACME",
    "7700000000024|2024-10-11|12|||Señor \"A|B\" Ltd  \r",
    "",
    "   ",
    "7700000000031|10/10/2024|1.5|2|3|X",
    "770000000003|2024-10-10|1.5|2|3|X",
    " 7700000000048|2024-10-10|1.5|2|3|X",
    "7700000000055|2024-10-10|1,5|2|3|X",
    "7700000000062|2024-10-10|-1.5|2|3|X",
    "7700000000079|2024-10-10||2|3|X",
    "7700000000086|2024-10-10|1.5|2|3",
    "7700000000093|2024-10-10|1.5|2|3|X|extra",
    "TOTAL|399",
    "7700000000109|2024-02-30|1.5|2|3|X",
]


def _lines(spark):
    rows = [("feed_1.dat", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_valid_rows(spark):
    got = {r["line_no"]: r for r in cost_feed_rows(_lines(spark)).collect()}
    assert sorted(got) == [2, 3]
    assert got[2]["cost"] == decimal.Decimal("375.2527")
    assert got[2]["effective_date"] == dt.date(2024, 10, 10)
    assert got[3]["wholesale_price"] is None and got[3]["retail_price"] is None
    assert got[3]["supplier_ref"] == "Señor A|B Ltd"


def test_quarantine_holds_every_other_nonempty_line(spark):
    got = {r["line_no"]: r["reason"] for r in cost_feed_quarantine(_lines(spark)).collect()}
    assert sorted(got) == list(range(6, 16))
    assert all(reason for reason in got.values())


def test_load_is_rerunnable(spark, tmp_path):
    rows_t, quar_t = str(tmp_path / "rows"), str(tmp_path / "quarantine")
    load_cost_feed(_lines(spark), rows_t, quar_t)
    load_cost_feed(_lines(spark), rows_t, quar_t)
    assert read_partitions(spark, rows_t, COST_FEED_ROWS).count() == 2


def test_a_corrected_file_leaves_no_old_lines(spark, tmp_path):
    """Made-up files: one is mended, one spoilt, and one isn't delivered again."""
    good, bad = "7700000000017|2024-10-10|1.5|2|3|X", "7700000000017|2024-10-10|free|2|3|X"
    targets = str(tmp_path / "rows"), str(tmp_path / "quarantine")
    for delivered in ({"a b.dat": bad, "b.dat": good, "c.dat": bad}, {"a b.dat": good, "b.dat": bad}):
        load_cost_feed(spark.createDataFrame([(name, 2, line) for name, line in delivered.items()],
                                             "file_name string, line_no int, line string"), *targets)
    stored = [{r.file_name for r in read_partitions(spark, target, schema).collect()}
              for target, schema in zip(targets, (COST_FEED_ROWS, COST_FEED_QUARANTINE))]
    assert stored == [{"a b.dat"}, {"b.dat", "c.dat"}]


def test_files_round_trip(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "feed_2.dat").write_text("\n".join([COST_FEED_HEADER,
                                                  "7700000000017|2024-10-10|1.5|2|3|X"]) + "\n")
    lines = read_cost_feed_files(spark, str(folder))
    assert [(r["file_name"], r["line_no"]) for r in lines.collect()][:2] == \
        [("feed_2.dat", 1), ("feed_2.dat", 2)]
    assert cost_feed_rows(lines).count() == 1
    scanned = scan_delimited(spark, str(folder))
    assert scanned.columns[:3] == ["barcode", "effective_date", "cost"]
    assert scanned.count() == 1


def test_feed_rows_against_revisions(spark):
    from helpers import costs
    from stockledger.plans.cost_reports import cost_feed_vs_revisions
    # Made-up feed lines and revisions for the test.
    lines = spark.createDataFrame([
        ("f.dat", 1, COST_FEED_HEADER),
        ("f.dat", 2, "7700000000017|2024-10-10|10|||X"),
        ("f.dat", 3, "7700000000024|2024-10-10|10|||X"),
        ("f.dat", 4, "7700000000031|2024-10-10|10|||X"),
        ("f.dat", 5, "not a row"),
    ], "file_name string, line_no int, line string")
    revs = costs(spark, """cost_id,effective_date,barcode,cost
1,2024-10-10,7700000000017,9
2,2024-10-10,7700000000017,10
3,2024-10-10,7700000000024,11
4,2024-10-09,7700000000031,10
""")
    got = {r["line_no"]: (r["status"], r["revisions"], r["latest_cost"])
           for r in cost_feed_vs_revisions(lines, revs).collect()}
    assert got == {2: ("matched", 2, decimal.Decimal("10")),
                   3: ("different_cost", 1, decimal.Decimal("11")),
                   4: ("missing", 0, None)}


def test_files_with_bom_and_crlf(spark, tmp_path):
    folder = tmp_path / "crlf"
    folder.mkdir()
    # Made-up feed file for the test: byte-order mark, Windows line ends, a trailer.
    text = "\ufeff" + COST_FEED_HEADER + "\r\n" + "7700000000017|2024-10-10|1.5|2|3|X  \r\n" + \
        "\r\n" + "TOTAL|1\r\n"
    (folder / "feed_3.dat").write_bytes(text.encode("utf-8"))
    lines = read_cost_feed_files(spark, str(folder))
    rows = cost_feed_rows(lines).collect()
    assert [(r["line_no"], r["supplier_ref"], r["cost"]) for r in rows] == \
        [(2, "X", decimal.Decimal("1.5"))]
    assert [r["line_no"] for r in cost_feed_quarantine(lines).collect()] == [4]


def test_lone_quote_in_the_last_field(spark):
    # Lines made up for the test.
    lines = spark.createDataFrame(
        [("f.dat", 2, '4006381333931|2024-02-01|1.50|||PIPE 3" X'),
         ("f.dat", 3, '4006381333931|2024-02-01|1.50|||"a|b"')], "file_name string, line_no int, line string")
    refs = {r["line_no"]: r["supplier_ref"] for r in cost_feed_rows(lines).collect()}
    assert refs == {2: "PIPE 3 X", 3: "a|b"}


def test_applying_a_feed_updates_the_history_once(spark, tmp_path):
    from stockledger.plans.cost_feed import apply_cost_feed
    from stockledger.sources.tables import COST_REVISIONS

    history = str(tmp_path / "history")
    day, loaded = dt.date(2024, 1, 5), dt.datetime(2024, 1, 5)
    # Made-up revisions and feed lines: one agrees, one corrects, one is new and delivered twice.
    held = [(i, day, barcode, decimal.Decimal(cost), None, None, loaded)
            for i, barcode, cost in ((3, "1" * 13, "9"), (7, "1" * 13, "10"), (8, "2" * 13, "20"))]
    spark.createDataFrame(held, COST_REVISIONS).write.parquet(history)
    lines = spark.createDataFrame(
        [("a", 1, "header"), ("a", 2, f"{'1' * 13}|2024-01-05|10.0|||x"), ("a", 3, f"{'2' * 13}|2024-01-05|20|25||x"),
         ("a", 4, f"{'3' * 13}|2024-01-05|1|||x"), ("b", 1, "header"), ("b", 2, f"{'3' * 13}|2024-01-05|2|||x")],
        "file_name string, line_no int, line string")
    added = {r["barcode"][0]: r for r in apply_cost_feed(lines, history).collect()}
    assert {k: (r["cost"], r["wholesale_price"], r["corrected_cost_id"]) for k, r in added.items()} == {
        "2": (20, 25, 8), "3": (2, None, None)}
    assert all(r["cost_id"] > 8 for r in added.values())
    assert apply_cost_feed(lines, history).count() == 0
    assert spark.read.parquet(history).count() == 5
