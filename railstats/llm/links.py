"""From links found in many tasks to classes of rows.

Rows with the same content form a *node*. Comparisons return, per node, the
number of rows it links with and one node that stands for all it reached.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.operators.graph import connected_components


def smallest_reachable(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For links between positions, given in both directions: the lowest position that each of ``n`` reaches."""
    lowest = np.arange(n)
    while True:
        new = lowest.copy()
        np.minimum.at(new, one, lowest[other])
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def linked_classes(nodes: DataFrame, compared: DataFrame) -> DataFrame:
    """``node, class_first, class_id, n_links`` for all nodes.

    ``nodes`` has ``node, copies`` (rows of the node), ``least_id`` and ``first``
    (what its class is ranked by); ``compared`` has ``node, links, hub``.
    """
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    linked = connected_components(compared.select(F.col("node").alias("src"), F.col("hub").alias("dst")))
    members = nodes.join(linked, "node")
    classes = members.groupBy("component").agg(F.min("least_id").alias("class_id"), F.min("first").alias("class_first"))
    of_linked = members.join(classes, "component").join(links, "node").select("node", "class_id", "class_first", "links")
    return nodes.join(of_linked, "node", "left").select(
        "node",
        F.coalesce("class_first", "first").alias("class_first"),
        F.when(F.col("links").isNull(), F.col("least_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
