"""Near copies among embeddings by cosine similarity, compared in tiles.

Unit vectors are turned onto their principal axes, so that the leading numbers
carry most of their length. Tiles are ranges of the first axis; tiles too far
apart on it hold no similar pair and never meet. Within a pair of tiles, products
grow axis by axis, and pairs stop as soon as the lengths of what is left cannot
lift them to the threshold. Equal vectors are compared once.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.llm.links import linked_classes, smallest_reachable
from railstats.session import cut_lineage

TILE = 8192
_BLOCK = 1024
_CLOSE = 1e-9
_COMPARED = "node binary, links long, hub binary"


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length 1, or None if it is missing, zero or holds a missing or non-finite number."""
    if not vector or None in vector:
        return None
    x = np.array(vector, float)
    largest = np.abs(x).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    x = x / largest
    return x / np.sqrt(x @ x)


def _rows(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def describe(batches):
        for batch in batches:
            units = [_unit(v) for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([None if u is None else blake2b(u.tobytes(), digest_size=16).digest() for u in units], pa.binary()),
                    pa.array(units, pa.list_(pa.float64())),
                ],
                ["id", "node", "unit"],
            )

    id_type = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(describe, f"id {id_type}, node binary, unit array<double>")


def _principal_axes(nodes: DataFrame, size: int) -> np.ndarray:
    """Axes by falling variance, as columns. Each task sends one sum of ``size`` squared numbers."""

    def moments(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = np.array(batch.column(0).to_pylist())
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"at": np.arange(size * size), "sum": total.ravel()})

    sums = nodes.select("unit").mapInArrow(moments, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at")
    total = sums.toArrow().column("sum").to_numpy().reshape(size, size)
    return np.linalg.eigh(total)[1][:, ::-1]


def _similar_pairs(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs at the threshold or above; a and b are x and y on their principal axes."""
    size = a.shape[1]
    rows, columns = np.arange(len(a)), np.arange(len(b))
    products, done = np.zeros((len(a), len(b))), 0
    for upto in sorted({-(-size // 4), -(-size // 2), size}):
        products += a[rows, done:upto] @ b[columns, done:upto].T
        done = upto
        left = np.sqrt((a[rows, done:] ** 2).sum(axis=1))[:, None] * np.sqrt((b[columns, done:] ** 2).sum(axis=1))
        possible = products + left >= threshold - _CLOSE
        stay, keep = possible.any(axis=1), possible.any(axis=0)
        rows, columns, products = rows[stay], columns[keep], products[np.ix_(stay, keep)]
        if not len(rows):
            return rows, columns
    one, other = np.nonzero(products >= threshold - _CLOSE)
    doubtful = np.abs(products[one, other] - threshold) <= _CLOSE
    one, other = rows[one], columns[other]
    # Turning onto the axes rounds; pairs right at the threshold are settled on the vectors themselves.
    right = np.ones(len(one), bool)
    right[doubtful] = np.einsum("ij,ij->i", x[one[doubtful]], y[other[doubtful]]) >= threshold
    return one[right], other[right]


def _compare(axes: np.ndarray, threshold: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        one, other = key[0].as_py(), key[1].as_py()
        table = table.sort_by([("tile", "ascending"), ("node", "ascending")])
        tiles, nodes = table.column("tile").to_numpy(), table.column("node").to_pylist()
        copies, x = table.column("copies").to_numpy(), np.array(table.column("unit").to_pylist())
        turned = x @ axes
        first = int((tiles == one).sum())
        links, hubs = np.zeros(len(x), np.int64), np.arange(len(x))
        for i in range(0, first, _BLOCK):
            for j in range(i if one == other else first, len(x), _BLOCK):
                here, there = slice(i, min(i + _BLOCK, first)), slice(j, j + _BLOCK)
                a, b = _similar_pairs(turned[here], turned[there], x[here], x[there], threshold)
                a, b = a + i, b + j
                a, b = a[a < b], b[a < b]
                if len(a):
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    # What was reached before, and the new links, in both directions.
                    every = np.arange(len(x))
                    hubs = smallest_reachable(len(x), np.concatenate((a, b, every, hubs)), np.concatenate((b, a, hubs, every)))
        found = np.flatnonzero(links)
        return pa.table(
            {
                "node": pa.array([nodes[i] for i in found], pa.binary()),
                "links": pa.array(links[found]),
                "hub": pa.array([nodes[hubs[i]] for i in found], pa.binary()),
            }
        )

    return compare


def _compared(nodes: DataFrame, size: int, n: int, threshold: float) -> DataFrame:
    """Links among ``n`` nodes whose vectors have ``size`` numbers."""
    axes = _principal_axes(nodes, size)
    position = F.aggregate(
        F.zip_with("unit", F.array(*[F.lit(float(v)) for v in axes[:, 0]]), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )
    placed = nodes.withColumn("position", position)
    tiles = -(-n // TILE)
    cuts = placed.approxQuantile("position", [i / tiles for i in range(1, tiles)], 0.1 / tiles) if tiles > 1 else []
    edges = [-np.inf, *sorted(set(cuts)), np.inf]
    # Unit vectors at the threshold are this far apart, and no farther on any axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)) + _CLOSE)
    ranges = [(i, float(low), float(high)) for i, (low, high) in enumerate(pairwise(edges))]
    one, other = (nodes.sparkSession.createDataFrame(ranges, f"{c} int, {c}_low double, {c}_high double") for c in ("one", "other"))
    pairs = one.join(other, (F.col("one") <= F.col("other")) & (F.col("other_low") <= F.col("one_high") + reach))
    meets = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("tile"))
    tile = F.size(F.filter(F.array(*[F.lit(float(c)) for c in edges[1:-1]]).cast("array<double>"), lambda c: F.col("position") >= c))
    return cut_lineage(
        placed.select("node", "copies", "unit", tile.alias("tile"))
        .join(meets, "tile")
        .groupBy("one", "other")
        .applyInArrow(_compare(axes, threshold), _COMPARED)
    )


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``threshold`` (above 0).

    Returns one row per row of ``vectors``: ``id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id that links lead to, its own
    included) and ``kept`` (true where that is its own id).

    Vectors that are NULL or zero or hold NULL or non-finite numbers link with
    nothing. Vectors link only with others of their length. Repeated rows link with
    each other. Rows with a NULL id take part; their component is NULL only if no
    member has an id.
    """
    rows = cut_lineage(_rows(vectors, id_col, vector_col))
    nodes = cut_lineage(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"), F.first("unit").alias("unit"))
    )
    sizes = nodes.groupBy(F.size("unit").alias("size")).count().orderBy("size").collect()
    compared = vectors.sparkSession.createDataFrame([], _COMPARED)
    for size, n in sizes:
        compared = compared.unionByName(_compared(nodes.where(F.size("unit") == size), size, n, threshold))
    classes = linked_classes(nodes.select("node", "copies", "least_id", F.col("least_id").alias("first")), compared)
    found = rows.select("id", "node").join(classes, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id"))
    return found.select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
