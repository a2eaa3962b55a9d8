"""Connected components of a large graph with DataFrame joins.

Every round rewires the edges towards the smallest node in reach: first each
node hands its larger neighbours to the smallest one it knows, then its smaller
ones.  The edge list never grows, and the rounds needed grow with the logarithm
of the longest chain.  The loop ends when a round changes no edge; by then every
node hangs directly from the smallest node of its component.  Each round is
checkpointed to the shared checkpoint folder, so the lineage stays one round
deep and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.session import ensure_checkpoint_dir


def _attach_larger(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    hubs = both.groupBy("src").agg(F.min("dst").alias("hub"))
    return (both.where(F.col("dst") > F.col("src")).join(hubs, "src")
            .select(F.col("dst").alias("src"), F.least("src", "hub").alias("dst"))
            .distinct())


def _attach_smaller(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    hubs = edges.groupBy("src").agg(F.min("dst").alias("hub"))
    moved = (edges.join(hubs, "src").where(F.col("dst") != F.col("hub"))
             .select(F.col("dst").alias("src"), F.col("hub").alias("dst")))
    return moved.unionByName(hubs.select("src", F.col("hub").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst``, in any
    direction and number.  Edge ends missing from ``nodes`` are added as nodes;
    null ends are ignored.  Returns ``id, component``, one row per distinct id.
    """
    ensure_checkpoint_dir(nodes.sparkSession)

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)),
                               F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    # Edges point from the larger to the smaller end throughout.
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint(eager=True))
    before, after = None, state(links)
    while after[0] and after != before:
        links = _attach_smaller(_attach_larger(links)).checkpoint(eager=True)
        before, after = after, state(links)
    ids = (nodes.select("id").where(F.col("id").isNotNull())
           .unionByName(links.select(F.col("dst").alias("id"))).distinct())
    return (ids.join(links.withColumnRenamed("src", "id"), "id", "full_outer")
            .select("id", F.coalesce("dst", "id").alias("component")))
