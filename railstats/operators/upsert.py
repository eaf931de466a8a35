"""Keyed upsert on plain Parquet.

Parquet has no ``MERGE``, so an upsert is a plan: union the stored rows with
the incoming ones and keep, per business key, the row with the highest landing
order ``(poll_id, element_no)``. Because the order is stored with every row,
replaying an older poll after a newer one changes nothing, and the result does
not depend on how polls are batched or in which order they arrive.

``row_number() = 1`` over the key is planned by Spark with a partial
per-key limit before the shuffle (``WindowGroupLimit``), so only candidate
winners cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstats.operators.joins import broadcast_checked
from railstats.schemas import LANDING_ORDER

_RN = "_rank_in_key"


def newest_first(order: Sequence[str] = LANDING_ORDER) -> list[Column]:
    return [F.col(c).desc() for c in order]


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """One row per key: the one with the highest ``order``, taken whole (NULLs included)."""
    w = Window.partitionBy(*key).orderBy(*newest_first(order))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def mark_positions(rows: DataFrame, *extra: Column) -> DataFrame:
    """The landing positions of ``rows`` as bitmaps, one per poll and 32,768 positions; ``extra`` are further aggregates."""
    bucket = F.bitmap_bucket_number("element_no").alias("_bucket")
    return rows.groupBy("poll_id", bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("element_no")).alias("_marks"), *extra)


def at_marked_positions(landed: DataFrame, marks: DataFrame) -> DataFrame:
    """The landed rows at positions that :func:`mark_positions` marked, and those without a position.

    With one bit per position the marks are small enough to broadcast, so all other rows stay where they are.
    """
    bit = F.bitmap_bit_position("element_no")
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(F.coalesce(byte, F.lit(0)), (bit % 8).cast("int")) == 1
    rows = landed.withColumn("_bucket", F.bitmap_bucket_number("element_no")).join(broadcast_checked(marks), ["poll_id", "_bucket"], "left")
    return rows.where(marked | F.col("poll_id").isNull() | F.col("element_no").isNull()).select(*landed.columns)


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = LANDING_ORDER,
) -> DataFrame:
    """Stored rows merged with a batch: a stored row is replaced only by a newer row of its key.

    Keys absent from the batch keep their stored row; columns new in the
    batch are added and read NULL on older rows (and the other way round).
    """
    if target is None:
        return latest_by_key(batch, key, order)
    merged = target.unionByName(batch, allowMissingColumns=True)
    return latest_by_key(merged, key, order)


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put ``columns`` first in that order (those present), then any others."""
    first = [c for c in columns if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])
