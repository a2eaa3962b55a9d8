"""Run the daily inventory ledger for one branch (or all) and a day range.

Example::

    python -m stockledger --branch 1 --start 2024-02-01 --end 2024-02-29 \\
        --tables /data/retail --counts /data/retail/stock_counts.parquet \\
        --target warehouse.inventory_ledger

Input tables come from a folder of Parquet files (``--tables``); ``--items``,
``--movements``, ``--costs`` and ``--counts`` name catalog tables or paths to use
instead.  Where a catalog table has column names of its own, ``--column
counts.on_hand=qty`` says that its column ``qty`` holds ``on_hand``.  Counts
without a column ``branch`` are those of ``--branch``.  Days, tables and columns
are checked before anything is written.  The target (catalog table or folder) is
partitioned by branch and stock_date; only the partitions this run produces
are replaced, so rerunning the same arguments repairs a failed or stopped run
and otherwise changes nothing.  Consecutive runs should overlap by one day;
with ``--hold-last-day`` on every run but the latest, each day is written by
the last run containing it, and any run can be repeated without changing the
target.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stockledger.functions.quantities import day_range
from stockledger.plans.ledger import COST_TIES, inventory_ledger
from stockledger.session import build_session
from stockledger.sinks.partitioned import write_partitions
from stockledger.sources.tables import Tables

SOURCES = {"items": "item_master", "movements": "stock_movements", "costs": "cost_revisions",
           "counts": "stock_counts"}


def column_mapping(entries: list[str]) -> dict[str, dict[str, str]]:
    """Parse ``source.declared=stored`` entries into a mapping by declared table name."""
    found: dict[str, dict[str, str]] = {}
    for entry in entries:
        names, _, stored = entry.partition("=")
        source, _, declared = names.partition(".")
        if source not in SOURCES or not declared or not stored:
            raise ValueError(f"{entry!r} is not of the form counts.on_hand=qty")
        found.setdefault(SOURCES[source], {})[declared] = stored
    return found


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="stockledger", description=__doc__.split("\n\n")[0])
    p.add_argument("--branch", help="branch code, compared as exact text; omit for every branch")
    p.add_argument("--start", required=True, help="first day, YYYY-MM-DD")
    p.add_argument("--end", required=True, help="last day, YYYY-MM-DD")
    p.add_argument("--target", required=True, help="catalog table or folder of the ledger")
    p.add_argument("--tables", help="folder holding the input tables as Parquet files")
    p.add_argument("--items", help="item master: catalog table or Parquet path")
    p.add_argument("--movements", help="stock movements: catalog table or Parquet path")
    p.add_argument("--costs", help="cost revisions: catalog table or Parquet path")
    p.add_argument("--counts", help="stock counts: catalog table or Parquet path")
    p.add_argument("--column", action="append", default=[], metavar="SOURCE.NAME=STORED",
                   help="a catalog table's own name for a column, such as counts.on_hand=qty")
    p.add_argument("--cost-ties", choices=COST_TIES, default="all",
                   help="revisions used on days priced by an earlier date")
    p.add_argument("--hold-last-day", action="store_true",
                   help="do not write the last day, whose holding gain looks ahead; the next "
                        "run, starting on that day, writes it")
    return p.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the ledger that the arguments describe and write it to the target."""
    start, end = day_range(args.start, args.end)
    sources = {name: f"{args.tables.rstrip('/')}/{name}.parquet" for name in SOURCES.values()} if args.tables else {}
    sources |= {name: getattr(args, source) for source, name in SOURCES.items() if getattr(args, source)}
    tables = Tables.from_sources(spark, sources, args.branch, column_mapping(args.column))
    ledger = inventory_ledger(tables.items, tables.movements, tables.costs, tables.counts,
                              start, end, args.branch, args.cost_ties)
    if args.hold_last_day:
        ledger = ledger.where(F.col("stock_date") < F.lit(end))
    write_partitions(ledger, args.target)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    day_range(args.start, args.end)  # before a session is started
    run(build_session("stockledger-ledger"), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
