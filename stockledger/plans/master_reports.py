"""Reports over the item master and how it links to costs and movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.quantities import parse_day
from stockledger.operators.graph import connected_components
from stockledger.plans.blocks import eligible_items
from stockledger.sources.tables import ITEM_MASTER


def shared_barcode_items(items: DataFrame) -> DataFrame:
    """Barcodes carried by two or more distinct eligible items."""
    pairs = (eligible_items(items).where(F.col("barcode").isNotNull())
             .select("barcode", "item_id").distinct())
    return (pairs.groupBy("barcode")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.array_sort(F.collect_list("item_id")).alias("item_ids"))
            .where(F.col("item_count") >= 2))


def duplicate_item_rows(items: DataFrame) -> DataFrame:
    """Item codes present in more than one master row, and whether the rows are identical."""
    versions = items.groupBy(*ITEM_MASTER.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("item_id")
            .agg(F.sum("n").cast("bigint").alias("master_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("master_rows") > 1)
            .select("item_id", "master_rows", "distinct_rows",
                    (F.col("distinct_rows") == 1).alias("identical")))


def items_without_cost(items: DataFrame, costs: DataFrame, day: str | dt.date = "2024-02-29") -> DataFrame:
    """Eligible items whose barcode has no revision on or before ``day``."""
    t = parse_day(day)
    priced = (costs.where(F.col("barcode").isNotNull() & (F.col("effective_date") <= F.lit(t)))
              .select("barcode").distinct())
    return (eligible_items(items).select("item_id", "barcode").distinct()
            .join(priced, "barcode", "left_anti").select("item_id", "barcode"))


def barcode_item_clusters(items: DataFrame, movements: DataFrame) -> DataFrame:
    """Item codes that are the same product, linked by barcodes, as connected components.

    Two items are linked when master rows give them the same barcode, or when a
    till scan of one item read a master barcode of the other.  Every barcode is
    turned into a star of edges to its smallest item, so the edge list grows
    with the items, never with the square of a barcode's items.
    """
    master = items.select("item_id", "barcode")
    known = master.where(F.col("barcode").isNotNull()).select("barcode", "item_id").distinct()
    scans = (movements.where(F.col("item_id").isNotNull() & F.col("scanned_barcode").isNotNull())
             .select(F.col("scanned_barcode").alias("barcode"), "item_id").distinct()
             .join(known.select("barcode").distinct(), "barcode", "left_semi"))
    holders = known.unionByName(scans).distinct()
    hub = holders.groupBy("barcode").agg(F.min("item_id").alias("hub"))
    edges = (holders.join(hub, "barcode").where(F.col("item_id") != F.col("hub"))
             .select(F.col("item_id").alias("src"), F.col("hub").alias("dst")).distinct())
    nodes = master.select("item_id").unionByName(scans.select("item_id")).distinct()
    labels = connected_components(nodes.withColumnRenamed("item_id", "id"), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias("item_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))

