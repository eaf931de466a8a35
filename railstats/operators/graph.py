"""Connected components of an undirected link table, as joins and aggregations.

Every pass first links each node's larger neighbours to its smallest known
neighbour, then each node and its smaller neighbours to their smallest. Both
steps keep the components as they are and shorten all paths, so the number of
passes grows with the logarithm of a component's length. Only pairs move
between tasks; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node of their component.

    ``links`` has columns ``src`` and ``dst`` of one orderable type; direction,
    repeated links, self-links and links with a NULL end have no effect on the
    result. Returns ``node, component`` for every node that has a link to another.
    """
    edges = cut_lineage(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    state = _state(edges)
    while True:
        edges = cut_lineage(_link_to_smallest(_link_larger_to_smallest(edges)))
        previous, state = state, _state(edges)
        if state == previous:
            break
    # Every remaining link leads from a node straight to its component's smallest node.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _link_larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node and its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    larger = edges.select(F.col("v").alias("node"), F.col("u").alias("neighbour"))
    # A node without a smaller neighbour is itself the smallest.
    return larger.join(smallest, F.col("node") == F.col("u"), "left").select(
        F.col("neighbour").alias("u"), F.coalesce("m", "node").alias("v")
    )


def _link_to_smallest(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal states mean equal link tables."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return tuple(row)
