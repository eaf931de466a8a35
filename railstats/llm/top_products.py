"""Exact search for the highest inner products, pruned by segment statistics.

A vector is cut into segments, each summed up by its mean and deviation. They
give a lower bound for the squared distance of two vectors, and so, with both
lengths, an upper bound for their inner product. Few wide segments rule out most
candidates, more and narrower ones most of the rest; survivors are computed
exactly. All numbers are integers, so results don't depend on the order of sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.session import cut_lineage

QUERIES_AT_ONCE = 4096
_CANDIDATES_AT_ONCE = 2048


class SegmentStatistics:
    """Means and deviations of all rows of a matrix at several resolutions, coarse to fine."""

    def __init__(self, vectors: np.ndarray):
        self.squares = (vectors**2).sum(axis=1)
        self.levels = []
        size = vectors.shape[1]
        for segments in sorted({min(size, 4), min(size, 16)}):
            starts = np.arange(segments) * size // segments
            lengths = np.diff(np.append(starts, size))
            means = np.add.reduceat(vectors, starts, axis=1) / lengths
            squares = np.add.reduceat(vectors**2, starts, axis=1) / lengths
            deviations = np.sqrt(np.maximum(squares - means**2, 0))
            self.levels.append((means * np.sqrt(lengths), deviations * np.sqrt(lengths)))

    def least_distances(self, other: SegmentStatistics, level: int, mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
        """Lower bounds of squared distances between chosen rows of both."""
        (m, d), (om, od) = self.levels[level], other.levels[level]
        return self.squares[mine, None] + other.squares[theirs] - 2 * (m[mine] @ om[theirs].T + d[mine] @ od[theirs].T)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[rank < k]


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def search(batches):
        of_queries = SegmentStatistics(queries)
        least = np.full(len(queries), -np.inf)  # a score that enters a query's list
        query, ids, scores = (np.empty(0, t) for t in (np.int64, np.int64, float))
        for batch in batches:
            for at in range(0, len(batch), _CANDIDATES_AT_ONCE):
                part = batch.slice(at, _CANDIDATES_AT_ONCE)
                new_ids, vectors = part.column(0).to_numpy(), np.array(part.column(1).to_pylist(), float)
                of_part = SegmentStatistics(vectors)
                rows, columns = np.arange(len(queries)), np.arange(len(vectors))
                for level in range(len(of_queries.levels)):
                    distance = of_queries.least_distances(of_part, level, rows, columns)
                    most = (of_queries.squares[rows, None] + of_part.squares[columns] - distance) / 2
                    possible = most >= least[rows, None] - 0.5
                    stay, keep = possible.any(axis=1), possible.any(axis=0)
                    rows, columns, possible = rows[stay], columns[keep], possible[np.ix_(stay, keep)]
                exact = queries[rows] @ vectors[columns].T
                possible &= (exact >= least[rows, None]) & (query_ids[rows, None] != new_ids[columns])
                one, other = np.nonzero(possible)
                query = np.concatenate((query, rows[one]))
                ids = np.concatenate((ids, new_ids[columns[other]]))
                scores = np.concatenate((scores, exact[one, other]))
                best = _best(query, ids, scores, k)
                query, ids, scores = query[best], ids[best], scores[best]
                full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
                lowest = np.full(len(queries), np.inf)
                np.minimum.at(lowest, query, scores)
                least[full] = lowest[full]
        yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "vec_id": ids, "score": scores.astype(np.int64)})

    return search


def top_products(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has integer ids and arrays of integers, whose products must stay
    below 2**53; ``is_query`` is a condition on its columns. Returns
    ``query_id, rank, vec_id, score``; equal scores rank by the smaller id, and a
    query with fewer than ``k`` candidates gets them all.

    Rows with a NULL id or vector or a NULL in it take no part. Of several rows
    with one id, that with the smallest vector counts. A shorter vector counts as if
    zeros followed.

    Queries are sent to all tasks in blocks of 4096, so memory is bounded however
    many there are; each block is one pass over the vectors.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull()))
    usable = usable.groupBy(F.col(id_col).cast("long").alias(id_col)).agg(F.min(vector_col).alias("_vector"))
    usable = cut_lineage(usable)
    longest = usable.agg(F.max(F.size("_vector"))).first()[0] or 0
    usable = usable.withColumn("_vector", F.concat("_vector", F.array_repeat(F.lit(0), F.lit(longest) - F.size("_vector"))))
    queries = usable.where(is_query)
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    found = None
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64(id_col), F.lit(blocks)) == block).orderBy(id_col).toArrow()
        if len(chosen):
            search = _search(chosen.column(0).to_numpy(), np.array(chosen.column(1).to_pylist(), float), k)
            part = usable.mapInArrow(search, "query_id long, vec_id long, score long")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
