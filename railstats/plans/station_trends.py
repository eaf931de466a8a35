"""Stations over time: shifts in their punctuality, and figures for any period from stored daily summaries."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig

# Registers (as a power of two) and buffer size that keep errors near 1 % for trains and 0.5 % of ranks for delays.
_TRAIN_PRECISION, _DELAY_PRECISION = 14, 600


def change_points(passages: DataFrame, least_days: int = 3, penalty: float = 3.0, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Parts of each station's history within which its on-time share keeps one level.

    Of all ways to cut the days with measured passages into parts of ``least_days`` or
    more, the one with the least squared error wins, where each part costs
    ``penalty * v * ln(days)`` and v is the noise seen between neighbouring days. Equal
    costs go to fewer parts, then to the earlier change. Only a row per station and
    day reaches the search, so it grows with the calendar and not with the traffic.
    """
    share = F.avg((F.col("delay_minutes") <= cfg.on_time_threshold).cast("double"))
    days = passages.where("delay_minutes is not null").groupBy("location_signature", "operating_day").agg(share.alias("x"))

    def parts(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("operating_day")
        x, day = station["x"].to_numpy(), station["operating_day"].to_numpy()
        n = len(x)
        noise = float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0
        sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
        # Cheapest cost, number of parts and end of the first part for the days from each one on.
        cost, count, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
        cost[n] = 0.0
        for i in range(n - 1, -1, -1):
            if n - i >= least_days:
                ends = np.arange(i + least_days, n + 1)
            elif i == 0:
                ends = np.array([n])
            else:
                continue
            error = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
            total = np.maximum(error, 0) + penalty * noise * math.log(n) + cost[ends]
            close = ends[total <= total.min() + 1e-9]
            best = close[np.argmin(count[close])]
            cost[i], count[i], end[i] = total[ends == best][0], count[best] + 1, best
        rows, i = [], 0
        while i < n:
            rows.append((station["location_signature"].iloc[0], day[i], day[end[i] - 1], end[i] - i, float(np.mean(x[i : end[i]]))))
            i = end[i]
        return pd.DataFrame(rows, columns=["location_signature", "first_day", "last_day", "n_days", "on_time_level"])

    schema = "location_signature string, first_day date, last_day date, n_days bigint, on_time_level double"
    return days.groupBy("location_signature").applyInPandas(parts, schema)


def daily_summaries(passages: DataFrame) -> DataFrame:
    """Per station and operating day: measured passages, and mergeable sketches of its trains and delays."""
    return passages.groupBy("location_signature", "operating_day").agg(
        F.count("delay_minutes").alias("n_measured"),
        F.hll_sketch_agg("train_ident", _TRAIN_PRECISION).alias("trains"),
        F.kll_sketch_agg_bigint(F.col("delay_minutes").cast("bigint"), _DELAY_PRECISION).alias("delays"),
    )


def store_daily_summaries(passages: DataFrame, path: str) -> DataFrame:
    """Write the summaries of the days in ``passages`` to ``path``, in place of earlier ones of these days; return all stored."""
    summaries = daily_summaries(passages).hint("rebalance", "operating_day")
    summaries.write.partitionBy("operating_day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return passages.sparkSession.read.schema(summaries.schema).parquet(path)


def period_statistics(summaries: DataFrame) -> DataFrame:
    """Distinct trains and typical delays of each station for every period between two of its days.

    Each first day starts a running merge of the stored summaries, so a longer period
    costs one more merge. Passages aren't read again.
    """
    first_days = summaries.select("location_signature", F.col("operating_day").alias("from_day"))
    so_far = Window.partitionBy("location_signature", "from_day").orderBy("operating_day")
    merged = (
        first_days.join(summaries, "location_signature")
        .where("operating_day >= from_day")
        .select(
            "location_signature",
            "from_day",
            F.col("operating_day").alias("to_day"),
            F.sum("n_measured").over(so_far).alias("n_measured"),
            F.hll_sketch_estimate(F.hll_union_agg("trains").over(so_far)).cast("double").alias("n_trains_est"),
            F.kll_merge_agg_bigint("delays").over(so_far).alias("delays"),
        )
    )

    def delay(share: float):
        return F.when(F.col("n_measured") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(share)))

    return merged.select("location_signature", "from_day", "to_day", "n_measured", "n_trains_est", delay(0.5).alias("p50"), delay(0.9).alias("p90"))
