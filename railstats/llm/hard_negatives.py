"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

All vectors are laid out along a Hilbert curve and written as a table of blocks, one
row each, with the least and greatest value of every dimension beside the packed
vectors. Interval arithmetic on these ranges bounds the products of a whole block
with a block of anchors. So a search for products within a window first looks at the
most promising block, which narrows the window, and then reads only the blocks that
can still hold something. Inside a task the bounds are taken again for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstats.session import cut_lineage, fresh_dir

BLOCK = 1024
ANCHORS = 512
_CURVE_AXES, _CURVE_BITS = 10, 6
_BLOCK_COLUMNS = "n long, low array<long>, high array<long>, ids binary, labels binary, vectors binary"


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integers from 0 to ``2**bits - 1`` (Skilling's transform)."""
    x = points.T.astype(np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            inverts = (x[i] & q) != 0
            swapped = np.where(inverts, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(inverts, q - 1, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[-1])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turned ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turned
    key = np.zeros_like(turned)
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b & 1)
    return key


def _along_curve(rows: DataFrame) -> DataFrame:
    """``id, label, vector`` with ``key``, by the dimensions that vary most, each cut into equal steps."""
    spread = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("sd"))
    axes = spread.orderBy(F.desc("sd"), "at").limit(_CURVE_AXES).collect()
    at, low = [r["at"] for r in axes], np.array([r["low"] for r in axes], float)
    step = np.array([max(1, r["high"] - r["low"] + 1) for r in axes]) / (1 << _CURVE_BITS)

    def place(batches):
        for batch in batches:
            if len(batch):
                points = (np.array(batch.column(2).to_pylist(), float)[:, at] - low) // step
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_key(points, _CURVE_BITS))], ["id", "label", "vector", "key"])

    return rows.mapInArrow(place, "id long, label long, vector array<long>, key long")


def _pack(size: int):
    """Rows of one task, in their order, as blocks of ``size`` rows; within a block they are sorted by id."""

    def pack(batches):
        waiting: list[tuple] = []

        def block(rows: list[tuple]) -> pa.RecordBatch:
            ids, labels, vectors = (np.array(c, np.int64) for c in zip(*sorted(rows, key=lambda r: r[0]), strict=True))
            low, high = vectors.min(axis=0).tolist(), vectors.max(axis=0).tolist()
            packed = {"ids": [ids.tobytes()], "labels": [labels.tobytes()], "vectors": [vectors.astype(np.int32).tobytes()]}
            return pa.RecordBatch.from_pydict({"n": [len(rows)], "low": [low], "high": [high], **packed})

        for batch in batches:
            waiting += zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            while len(waiting) >= size:
                yield block(waiting[:size])
                del waiting[:size]
        if waiting:
            yield block(waiting)

    return pack


def write_blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (with ``key``) as a Parquet table of blocks along the curve, numbered in ``block``."""
    folder = fresh_dir(rows.sparkSession, "blocks")
    blocks = rows.orderBy("key", "id").select("id", "label", "vector").mapInArrow(_pack(size), _BLOCK_COLUMNS)
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _product_bounds(zones: DataFrame) -> DataFrame:
    """Pairs of anchor and candidate blocks with the ``least`` and ``most`` that a product can be."""
    def total(pick):
        def add(s, i):
            return s + pick(*[F.get(F.col(a), i) * F.get(F.col(b), i) for a in ("anchor_low", "anchor_high") for b in ("low", "high")])

        return F.aggregate(F.sequence(F.lit(0), F.size("low") - 1), F.lit(0).cast("long"), add)

    return zones.select("anchor_block", "block", total(F.least).alias("least"), total(F.greatest).alias("most"))


def _anchor_ids(batches):
    """Numbers and ids of all anchors."""
    for batch in batches:
        for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = np.frombuffer(packed, np.int64)
            yield pa.RecordBatch.from_pydict({"anchor_block": np.full(len(ids), block), "anchor_id": ids})


def _matrix(packed: bytes, ids: np.ndarray) -> np.ndarray:
    return np.frombuffer(packed, np.int32).reshape(len(ids), -1).astype(float)


def _search(k: int, same_label: bool):
    """For each window of the anchors, the ``k`` best rows of one candidate block that lie in it."""

    def best(row: dict) -> pa.RecordBatch:
        anchor_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("anchor_ids", "ids"))
        anchor_labels, labels = (np.frombuffer(row[c], np.int64) for c in ("anchor_labels", "labels"))
        anchors, vectors = _matrix(row["anchor_vectors"], anchor_ids), _matrix(row["vectors"], ids)
        anchor, goal, least, most = (np.array(c, np.int64) for c in zip(*[w.values() for w in row["windows"]], strict=True))
        at = np.searchsorted(anchor_ids, anchor)
        low, high = np.array(row["low"], float), np.array(row["high"], float)
        positive, negative = np.maximum(anchors, 0), np.minimum(anchors, 0)
        possible = ((positive @ high + negative @ low)[at] >= least) & ((positive @ low + negative @ high)[at] <= most)
        anchor, goal, least, most, at = (a[possible] for a in (anchor, goal, least, most, at))
        used, of_used = np.unique(at, return_inverse=True)
        products = (anchors[used] @ vectors.T)[of_used]
        fits = (products >= least[:, None]) & (products <= most[:, None]) & (ids != anchor[:, None])
        fits &= (labels == anchor_labels[at][:, None]) == same_label
        products[~fits] = -np.inf
        found = []
        # Rows lie in the order of their ids, so the first of equal products has the smallest.
        every = np.arange(len(products))
        for _ in range(min(k, len(ids)) if len(products) else 0):
            column = products.argmax(axis=1)
            score = products[every, column]
            hit = np.flatnonzero(score > -np.inf)
            found.append((anchor[hit], goal[hit], ids[column[hit]], score[hit].astype(np.int64)))
            products[every, column] = -np.inf
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 4
        block = np.full(len(columns[0]), row["anchor_block"], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (block, *columns)], ["anchor_block", "anchor_id", "goal", "id", "score"])

    def search(batches):
        for batch in batches:
            for i in range(len(batch)):
                yield best(batch.slice(i, 1).to_pylist()[0])

    return search


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each window with their rank, ties to the smaller id."""
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_in_windows(windows: DataFrame, anchors: DataFrame, blocks: DataFrame, bounds: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each window, its ``k`` best rows with the anchor's label, or with others.

    ``windows`` has ``anchor_block, anchor_id, goal, least, most``: an anchor may have
    several, told apart by ``goal``, and products from ``least`` to ``most`` lie in it.
    Returns ``anchor_block, anchor_id, goal, id, score, rank``.
    """

    def run(windows: DataFrame, pairs: DataFrame) -> DataFrame:
        # A block of anchors bounds how many windows come together.
        of_block = windows.groupBy("anchor_block").agg(F.collect_list(F.struct("anchor_id", "goal", "least", "most")).alias("windows"))
        joined = pairs.select("anchor_block", "block").join(of_block, "anchor_block").join(anchors, "anchor_block").join(blocks, "block")
        columns = ["anchor_block", "windows", "anchor_ids", "anchor_labels", "anchor_vectors", "low", "high", "ids", "labels", "vectors"]
        return joined.select(*columns).mapInArrow(_search(k, same_label), "anchor_block long, anchor_id long, goal long, id long, score long")

    ranked = bounds.withColumn("turn", F.row_number().over(Window.partitionBy("anchor_block").orderBy(F.desc("most"), "block")))
    ranked = cut_lineage(ranked)
    early = cut_lineage(_first(run(windows, ranked.where("turn = 1")), k))
    # Once a window holds k rows, only scores from the k-th on matter.
    reached = early.where(F.col("rank") == k).select("anchor_id", "goal", "score")
    narrowed = cut_lineage(windows.join(reached, ["anchor_id", "goal"], "left").withColumn("least", F.greatest("least", "score")).drop("score"))
    spans = narrowed.groupBy("anchor_block").agg(F.min("least").alias("from"), F.max("most").alias("to"))
    rest = ranked.where("turn > 1").join(spans, "anchor_block").where("most >= from and least <= to")
    return _first(early.drop("rank").unionByName(run(narrowed, rest)), k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "vector",
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels within a window.

    ``vectors`` has integer ids and labels and arrays of integers, whose products
    must stay below 2**53; ``is_anchor`` is a condition on its columns. Closeness is
    the inner product. Positives are the ``positives`` closest other rows of the
    anchor's label. A negative's score lies between ``least_percent`` and
    ``most_percent`` of the positive's, both included. Returns ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.
    Equal scores rank by the smaller id; where there are fewer rows, all are returned.

    Rows with a NULL id, label or vector or a NULL in it take no part. Of several rows
    with one id, that with the smallest label and vector counts. A shorter vector
    counts as if zeros followed. Negative positive scores have no window.
    """
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull())
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<long>").alias("vector")).alias("row"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = cut_lineage(rows.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select("id", "row.*", "is_anchor"))
    length = rows.agg(F.max(F.size("vector"))).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
    rows = rows.withColumn("vector", padded)
    blocks = write_blocks(_along_curve(rows.select("id", "label", "vector")), BLOCK)
    anchors = write_blocks(_along_curve(rows.where("is_anchor").select("id", "label", "vector")), ANCHORS)
    anchors = anchors.toDF(*[f"anchor_{c}" for c in anchors.columns])
    # A stated set of anchors meets all rows, both in blocks; only their ranges are paired.
    bounds = cut_lineage(_product_bounds(anchors.select("anchor_block", "anchor_low", "anchor_high").crossJoin(blocks.select("block", "low", "high"))))
    every = anchors.select("anchor_block", "anchor_ids").mapInArrow(_anchor_ids, "anchor_block long, anchor_id long")
    anywhere = every.select("*", *[F.lit(v).cast("long").alias(n) for n, v in (("goal", 0), ("least", -(2**53)), ("most", 2**53))])
    closest = cut_lineage(best_in_windows(anywhere, anchors, blocks, bounds, positives, same_label=True))

    def percent(share: int) -> Column:
        """A share of the positive's score, rounded down."""
        scaled = F.col("score") * share
        return ((scaled - F.pmod(scaled, F.lit(100))) / 100).cast("long")

    windows = closest.select(
        "anchor_block", "anchor_id", F.col("id").alias("goal"), (-percent(-least_percent)).alias("least"), percent(most_percent).alias("most")
    ).where("least <= most")
    found = best_in_windows(windows, anchors, blocks, bounds, negatives, same_label=False)
    scores = closest.select("anchor_id", F.col("id").alias("goal"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "goal"]).select(
        "anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
