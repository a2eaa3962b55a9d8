"""The command-line ledger job and the laws of the day classes."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from stockledger import jobs
from stockledger.__main__ import main
from stockledger.plans import ledger
from stockledger.sinks.partitioned import read_partitions


def test_job_writes_and_reruns_unchanged(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    target = str(tmp_path / "ledger")
    args = ["--branch", "1", "--start", "2024-02-01", "--end", "2024-02-10",
            "--tables", folder, "--target", target]
    assert main(args) == 0
    first = collections.Counter(tuple(r) for r in read_partitions(spark, target).collect())
    assert main(args) == 0
    again = collections.Counter(tuple(r) for r in read_partitions(spark, target).collect())
    assert first == again and sum(first.values()) > 0
    expected = jobs._t(spark, folder)
    direct = ledger.inventory_ledger(expected.items, expected.movements, expected.costs,
                                     expected.counts, "2024-02-01", "2024-02-10", "1")
    assert first == collections.Counter(tuple(r) for r in direct.collect())


@pytest.mark.parametrize("start,end", [("2024-02-30", "2024-03-01"), ("2024-03-02", "2024-03-01")])
def test_job_fails_before_writing(data_dir, tmp_path, start, end):
    target = str(tmp_path / "ledger")
    with pytest.raises(ValueError):
        main(["--start", start, "--end", end, "--tables", f"{data_dir}/sf0.001",
              "--target", target])
    assert not os.path.exists(target)


def test_classes_are_disjoint_and_order_free(spark, data_dir):
    t = jobs._t(spark, f"{data_dir}/sf0.01")
    days = ledger.inventory_days(t.items, t.movements, t.costs, t.counts,
                                 "2024-02-01", "2024-02-29", "1")
    per_cell = (days.groupBy("item_id", "barcode", "stock_date")
                .agg(F.countDistinct("day_class").alias("classes")))
    assert per_cell.where("classes > 1").count() == 0
    assert days.where(~F.col("stock_date").between("2024-02-01", "2024-02-29")).count() == 0
    shuffled = [df.repartition(7).orderBy(F.rand(3)) for df in
                (t.items, t.movements, t.costs, t.counts)]
    again = ledger.inventory_days(*shuffled, "2024-02-01", "2024-02-29", "1")
    assert collections.Counter(tuple(r) for r in days.collect()) == \
        collections.Counter(tuple(r) for r in again.collect())


def test_job_holds_the_provisional_last_day(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    target = str(tmp_path / "ledger")
    main(["--branch", "1", "--start", "2024-02-01", "--end", "2024-02-05", "--tables", folder,
          "--target", target, "--hold-last-day"])
    days = {r["stock_date"].day for r in read_partitions(spark, target).select("stock_date").collect()}
    assert days == {1, 2, 3, 4}


def test_job_for_every_branch_reruns_unchanged(spark, data_dir, tmp_path):
    target = str(tmp_path / "ledger")
    args = ["--start", "2024-02-01", "--end", "2024-02-03", "--tables", f"{data_dir}/sf0.001",
            "--target", target]
    main(args)
    first = collections.Counter(tuple(r) for r in read_partitions(spark, target).collect())
    main(args)
    assert collections.Counter(tuple(r) for r in read_partitions(spark, target).collect()) == first
    assert len({row[9] for row in first}) > 1


def test_counts_without_branch_belong_to_the_run(spark, data_dir, tmp_path):
    folder, own = f"{data_dir}/sf0.001", str(tmp_path / "counts")
    spark.read.parquet(f"{folder}/stock_counts.parquet").where("branch = '1'").drop("branch").write.parquet(own)
    days = ["--start", "2024-02-01", "--end", "2024-02-05", "--tables", folder]
    results = []
    for name, more in (("whole", []), ("own", ["--counts", own])):
        main(["--branch", "1", *days, "--target", str(tmp_path / name), *more])
        results.append(collections.Counter(tuple(r) for r in read_partitions(spark, str(tmp_path / name)).collect()))
    assert results[0] == results[1] and sum(results[0].values()) > 0


def test_files_without_a_declared_column_are_refused(spark, data_dir, tmp_path):
    from stockledger.sources.tables import read_files

    path = str(tmp_path / "items")
    spark.read.parquet(f"{data_dir}/sf0.001/item_master.parquet").drop("barcode").write.parquet(path)
    with pytest.raises(ValueError, match="barcode"):
        read_files(spark, path, "item_master")


#: Stored column names of the catalog tables below, where they are not the declared ones.
OWN_NAMES = {"items": {"item_id": "article", "barcode": "ean"}, "movements": {"branch": "shop", "quantity": "qty"},
             "costs": {"cost": "price"}, "counts": {"on_hand": "pieces"}}


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    """Catalog tables with names of their own, and the counts of branch 1 without a branch column."""
    t = jobs._t(spark, f"{data_dir}/sf0.001")
    tables = {"items": t.items, "movements": t.movements, "costs": t.costs,
              "counts": t.counts.where("branch = '1'").drop("branch")}
    for source, table in tables.items():
        table.withColumnsRenamed(OWN_NAMES[source]).write.saveAsTable(f"own_{source}")
    yield [part for source in tables for part in (f"--{source}", f"own_{source}")]
    for source in tables:
        spark.sql(f"DROP TABLE own_{source}")


DAYS = ["--start", "2024-02-01", "--end", "2024-02-05"]
MAPPING = [part for source, names in OWN_NAMES.items() for declared, stored in names.items()
           for part in ("--column", f"{source}.{declared}={stored}")]


def _ledger(spark, target):
    return collections.Counter(tuple(r) for r in read_partitions(spark, target).collect())


def test_catalog_tables_with_other_names(spark, data_dir, tmp_path, warehouse):
    folder, paths = f"{data_dir}/sf0.001", [str(tmp_path / name) for name in "abc"]
    main(["--branch", "1", *DAYS, "--target", paths[0], "--tables", folder])
    main(["--branch", "1", *DAYS, "--target", paths[1], *warehouse, *MAPPING])
    # Counts from a file beside catalog tables.
    main(["--branch", "1", *DAYS, "--target", paths[2], *warehouse[:6], *MAPPING[:-2],
          "--counts", f"{folder}/stock_counts.parquet"])
    found = [_ledger(spark, path) for path in paths]
    assert found[0] == found[1] == found[2] and sum(found[0].values()) > 0


@pytest.mark.parametrize("arguments,message", [
    (["--branch", "1", *MAPPING[2:]], "own_items has no column item_id"),
    (["--branch", "1", *MAPPING, "--column", "counts.branch=shop"], "own_counts has no column shop"),
    (["--branch", "1", *MAPPING, "--column", "items.colour=c"], "no column colour"),
    (["--branch", "1", *MAPPING, "--column", "shelves.a=b"], "is not of the form"),
    (["--branch", "1", *MAPPING, "--costs", "no_such_table"], "no table no_such_table"),
    (MAPPING, "a run of one branch"),
])
def test_wrong_tables_fail_before_any_write(tmp_path, warehouse, arguments, message):
    target = str(tmp_path / "ledger")
    with pytest.raises(ValueError, match=message):
        main([*DAYS, "--target", target, *warehouse, *arguments])
    assert not os.path.exists(target)


def test_the_folder_needs_the_tables_of_the_run_only(spark, data_dir, tmp_path):
    folder, target = tmp_path / "tables", str(tmp_path / "ledger")
    folder.mkdir()
    for name in ("item_master", "stock_movements", "cost_revisions"):
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    main(["--branch", "1", *DAYS, "--target", target, "--tables", str(folder),
          "--counts", f"{data_dir}/sf0.001/stock_counts.parquet"])
    assert _ledger(spark, target)
