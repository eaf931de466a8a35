"""Join of texts by the Jaccard similarity of their word n-grams.

1. Every text becomes a set of word n-grams. Texts with equal sets are copies
   and go on as one *node*, so thousands of copies cost no more than one.
2. MinHash signatures are cut into bands (numbers chosen for the wanted
   recall). In each band, nodes with equal hashes are linked to the smallest of
   them; connected candidates form a *neighbourhood*.
3. Each neighbourhood is compared on its full n-gram sets, in pairs of blocks
   of bounded size. A block pair returns counts and one link per node, not the
   pairs, so large groups of near copies neither meet in one task nor multiply
   rows. Comparing all members is still quadratic in a group's different texts;
   that is the price of exact link counts.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.llm.links import linked_classes, smallest_reachable
from railstats.llm.shingles import BandHasher, bands_and_rows, shingle_set
from railstats.operators.graph import connected_components
from railstats.session import cut_lineage

BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2_000_000
_COLUMNS_AT_ONCE = 8192


def _node(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _signatures(docs: DataFrame, id_col: str, text_col: str, width: int, threshold: float, recall: float) -> DataFrame:
    """Per row: id, hash of the text, node, number of shingles, band hashes."""
    hasher_args = bands_and_rows(threshold, recall)

    def sign(batches):
        hasher = BandHasher(*hasher_args)
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(map(_node, sets), pa.binary()),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([hasher(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "text_hash", "node", "shingles", "bands"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {id_type}, text_hash long, node binary, shingles long, bands array<long>")


def _neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Candidate groups: ``node, component`` for every node that shares a band with another."""
    banded = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    hubs = banded.groupBy("band", "hash").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return connected_components(
        banded.join(hubs, ["band", "hash"]).where("node != hub").select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    )


def _common_counts(sets: list[np.ndarray], first: int) -> np.ndarray:
    """Sizes of the intersections of the first ``first`` sets with all sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner = owner[shared]
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((first, len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(column, (at, at + _COLUMNS_AT_ONCE))
        here = np.zeros((len(sets), int(column[hi - 1]) - at + 1), np.float32)
        here[owner[lo:hi], column[lo:hi] - at] = 1
        common += here[:first] @ here.T
    return common


def _compare(width: int, threshold: float):
    """Compare the texts of one pair of blocks; within one block, all its texts."""

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        one, other = key[1].as_py(), key[2].as_py()
        rows = {}
        for node, block, copies, text in zip(*(table.column(c).to_pylist() for c in ("node", "block", "copies", "text")), strict=True):
            if node not in rows:
                rows[node] = (block, node, copies, shingle_set(text, width))
        members = sorted(rows.values(), key=lambda r: (r[0] != one, r[1]))
        first = sum(r[0] == one for r in members)
        if len(members) < 2 or not first:
            return _linked([], [], [])
        sets = [r[3] for r in members]
        sizes = np.array([len(s) for s in sets])
        common = _common_counts(sets, first)
        similar = common >= threshold * (sizes[:first, None] + sizes[None, :] - common) - 1e-3
        linked = np.zeros((len(sets), len(sets)), bool)
        linked[:first] = similar
        if one != other:
            linked[:first, :first] = False
        linked |= linked.T
        np.fill_diagonal(linked, False)
        found = np.flatnonzero(linked.any(axis=1))
        copies = np.array([r[2] for r in members], np.int64)
        # Positions order nodes within a block only, so any member may stand for the others here.
        hubs = smallest_reachable(len(linked), *np.nonzero(linked))
        return _linked([members[i][1] for i in found], linked[found] @ copies, [members[hubs[i]][1] for i in found])

    return compare


def _linked(nodes, links, hubs) -> pa.Table:
    return pa.table({"node": pa.array(nodes, pa.binary()), "links": pa.array(links, pa.int64()), "hub": pa.array(hubs, pa.binary())})


def _in_block_pairs(members: DataFrame) -> DataFrame:
    """Deal each neighbourhood into blocks of bounded size; a node goes to every pair that holds its block."""
    sizes = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    return placed


def similar_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Link texts whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: ``id``, ``text_hash``, ``class_id``
    (smallest id that links lead to, its own included), ``n_links`` (other rows
    linked directly, copies included) and ``is_first`` (true on the rows that
    hold the smallest id and text hash of their class).

    ``recall`` is the chance to find a pair right at the threshold; more similar
    pairs are found more surely. Texts shorter than ``width`` words match only
    if all their words do. NULL texts and texts without words link with
    nothing. Rows with a NULL id take part; their class id is NULL only if no
    member has an id. Repeated rows are copies of each other. Other columns of
    ``docs`` are not read.
    """
    rows = cut_lineage(_signatures(docs, id_col, text_col, width, threshold, recall))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("least_id"),
        F.min(F.struct("id", "text_hash")).alias("first"),
        F.first("shingles").alias("shingles"),
        F.first("bands").alias("bands"),
    )
    nodes = cut_lineage(nodes)
    candidates = cut_lineage(_in_block_pairs(nodes.drop("bands").join(_neighbourhoods(nodes), "node")))

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    wanted = candidates.select("node", "component", "blocks", "block", "copies", "first").hint("shuffle_hash")
    compared = (
        texts.join(wanted, texts["id"].eqNullSafe(wanted["first.id"]) & (texts["text_hash"] == wanted["first.text_hash"]))
        .select("node", "component", "block", "copies", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"))
        .withColumns({"one": F.least("block", "partner"), "other": F.greatest("block", "partner")})
        .groupBy("component", "one", "other")
        .applyInArrow(_compare(width, threshold), "node binary, links long, hub binary")
    )
    compared = cut_lineage(compared)

    of_nodes = linked_classes(nodes.select("node", "copies", "least_id", "first"), compared)
    return rows.join(of_nodes, "node", "left").select(
        "id",
        "text_hash",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("class_first").eqNullSafe(F.struct("id", "text_hash")) | F.col("node").isNull(), F.lit(True)).alias("is_first"),
    )


def one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without their near copies: of each class of ``similar_texts`` one row stays.

    It is the one with the smallest id. Rows whose text is NULL or has no words all stay.
    """
    found = similar_texts(docs, id_col, text_col, **options)
    kept = found.where("is_first").groupBy("id", "text_hash").agg(F.max("n_links").alias("n_links")).hint("shuffle_hash")
    # Whole rows in one column can't clash with the names here.
    rows = docs.select(F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"), F.struct("*").alias("row"))
    joined = rows.join(kept, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")))
    # Only rows with copies can be repeated rows.
    alone, first = joined.where("n_links = 0"), joined.where("n_links > 0").dropDuplicates(["row_id", "row_hash"])
    return alone.select("row.*").unionByName(first.select("row.*"))
