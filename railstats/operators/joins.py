"""Join helpers: size-checked broadcast and the anti-join for coverage checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.config import DEFAULT


def broadcast_checked(df: DataFrame, max_bytes: int = DEFAULT.broadcast_byte_limit) -> DataFrame:
    """``df`` with a broadcast hint if its rows take at most ``max_bytes`` as JSON, else without.

    Measuring computes the dimension once more, which leaves no cache to release.
    Beyond the limit Spark chooses a shuffle join.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def unmatched_keys(keys: DataFrame, dimension: DataFrame, on: str, dim_column: str | None = None) -> DataFrame:
    """Non-NULL keys of ``keys[on]`` absent from ``dimension[dim_column]`` (NULLs in the dimension hide nothing)."""
    dim_column = dim_column or on
    dim = dimension.select(F.col(dim_column).alias(on)).where(F.col(on).isNotNull())
    return keys.where(F.col(on).isNotNull()).join(dim, on, "left_anti")


def lookup(df: DataFrame, dim: DataFrame, left_on: str, dim_key: str, dim_value: str, out: str) -> DataFrame:
    """Left join adding ``dim[dim_value]`` as ``out`` where ``df[left_on] == dim[dim_key]``."""
    d = dim.select(F.col(dim_key).alias(f"_k_{out}"), F.col(dim_value).alias(out))
    return df.join(d, F.col(left_on) == F.col(f"_k_{out}"), "left").drop(f"_k_{out}")


def lookup_many(df: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], dim_key: str, dim_value: str) -> DataFrame:
    for left_on, out in pairs:
        df = lookup(df, dim, left_on, dim_key, dim_value, out)
    return df
