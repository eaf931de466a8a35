"""Staging and mart models: staged announcements and stations, the train
dimension, the passage fact and the daily summary.

Each is a ``DataFrame -> DataFrame`` function. The fact needs the train
dimension's attributes on every row of a (train, operating day); when the
dimension is not already stored they are computed with a window over that
group, which shares one shuffle with the grouping instead of aggregating and
joining back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.expressions import (
    delay_minutes,
    direction,
    effective_time,
    first_element,
    on_time,
    point_coordinates,
    round_metric,
    train_type,
)
from railstats.functions.timefn import operating_day
from railstats.operators.children import FIRST_CHILDREN, attach_first_children
from railstats.operators.filters import drop_deleted, filter_rich_rows
from railstats.operators.joins import broadcast_checked, lookup_many

STAGED_COLUMNS = (
    "train_ident",
    "location_signature",
    "activity_type",
    "is_advertised",
    "operator",
    "train_owner",
    "product_name",
    "traffic_type",
    "from_signature",
    "to_signature",
    "advertised_time",
    "estimated_time",
    "actual_time",
    "track",
    "canceled",
)

DIMENSION_COLUMNS = (
    "train_ident",
    "operating_day",
    "operator",
    "train_owner",
    "product_name",
    "traffic_type",
    "train_type",
)

FACT_COLUMNS = (
    "train_ident",
    "operating_day",
    "location_signature",
    "station_name",
    "activity_type",
    "train_type",
    "operator",
    "product_name",
    "from_signature",
    "from_name",
    "to_signature",
    "to_name",
    "direction",
    "advertised_time",
    "estimated_time",
    "actual_time",
    "effective_time",
    "delay_minutes",
    "track",
    "canceled",
)

SUMMARY_KEY = ("operating_day", "location_signature", "station_name", "direction", "train_type")
SUMMARY_COLUMNS = SUMMARY_KEY + ("n_trains", "n_passages", "n_cancelled", "avg_delay_min", "pct_on_time")


def stage_announcements(raw: DataFrame) -> DataFrame:
    """Raw current rows renamed and flattened to fifteen columns; nothing is filtered.

    Array fields take element 0 by position (not by priority or order). An
    ``operating_day`` column already on the raw rows is carried along.
    """
    firsts = {column: first_element(F.col(array), field) for array, (field, column) in FIRST_CHILDREN.items()}
    return _staged(raw.withColumns(firsts))


def stage_from_child_tables(parents: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """As :func:`stage_announcements`, from rows stored without arrays and the child tables beside them."""
    return _staged(attach_first_children(parents, children))


def _staged(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("advertised_train_ident").alias("train_ident"),
        "location_signature",
        "activity_type",
        F.col("advertised").alias("is_advertised"),
        "operator",
        "train_owner",
        "product_name",
        "traffic_type",
        "from_signature",
        "to_signature",
        F.col("advertised_time_at_location").alias("advertised_time"),
        F.col("estimated_time_at_location").alias("estimated_time"),
        F.col("time_at_location").alias("actual_time"),
        F.col("track_at_location").alias("track"),
        "canceled",
        *(["operating_day"] if "operating_day" in raw.columns else []),
    )


def stage_stations(raw_stations: DataFrame) -> DataFrame:
    """Live stations with name, advertised flag and WGS84 coordinates."""
    lon, lat = point_coordinates(F.col("geometry__wgs84"))
    return drop_deleted(raw_stations).select(
        "location_signature",
        F.col("advertised_location_name").alias("station_name"),
        F.col("advertised").alias("is_advertised"),
        lon.alias("longitude"),
        lat.alias("latitude"),
    )


def with_day(staged: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    if "operating_day" in staged.columns:
        return staged
    return staged.withColumn("operating_day", operating_day(F.col("advertised_time"), cfg.tz))


def train_day_attributes(rich: DataFrame) -> DataFrame:
    """One row per (train, operating day) of rich rows; each attribute is its smallest non-NULL value."""
    return rich.groupBy("train_ident", "operating_day").agg(
        F.min("operator").alias("operator"),
        F.min("train_owner").alias("train_owner"),
        F.min("product_name").alias("product_name"),
        F.min("traffic_type").alias("traffic_type"),
    )


def classify(df: DataFrame) -> DataFrame:
    return df.withColumn("train_type", train_type(F.col("product_name"), F.col("traffic_type"), F.col("operator")))


def train_dimension(staged: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """One row per train and operating day with rich rows; the type is classified after grouping."""
    rich = filter_rich_rows(with_day(staged, cfg))
    return classify(train_day_attributes(rich)).select(*DIMENSION_COLUMNS)


def _dimension_over_group(staged: DataFrame) -> DataFrame:
    """The dimension's operator, product and type on every row of its (train, day), by a window."""
    w = Window.partitionBy("train_ident", "operating_day")
    rich = F.col("product_name").isNotNull() | F.col("operator").isNotNull()

    def rich_min(c: str) -> Column:
        return F.min(F.when(rich, F.col(c))).over(w)

    has_rich = F.max(rich.cast("int")).over(w) == 1
    dim_product, dim_traffic, dim_operator = rich_min("product_name"), rich_min("traffic_type"), rich_min("operator")
    return staged.select(
        *[c for c in staged.columns if c not in ("operator", "product_name", "train_type")],
        F.when(has_rich, train_type(dim_product, dim_traffic, dim_operator)).alias("train_type"),
        dim_operator.alias("operator"),
        dim_product.alias("product_name"),
    )


def passage_facts(
    staged: DataFrame,
    stations: DataFrame,
    cfg: RailConfig = DEFAULT,
) -> DataFrame:
    """The passage fact: one row per staged row with names, train type, direction, effective time and delay.

    Train type, operator and product come from the train dimension of the
    row's (train, operating day), NULL without one; the same values are
    computed in place, so the stored dimension need not be joined.
    """
    df = _dimension_over_group(with_day(staged, cfg))
    names = broadcast_checked(stations.select("location_signature", "station_name"), cfg.broadcast_byte_limit)
    df = lookup_many(
        df,
        names,
        [("location_signature", "station_name"), ("from_signature", "from_name"), ("to_signature", "to_name")],
        "location_signature",
        "station_name",
    )
    eff = effective_time(F.col("actual_time"), F.col("estimated_time"))
    return df.select(
        *[
            {
                "direction": direction(F.col("to_signature"), cfg).alias("direction"),
                "effective_time": eff.alias("effective_time"),
                "delay_minutes": delay_minutes(F.col("advertised_time"), eff).alias("delay_minutes"),
            }.get(c, F.col(c))
            for c in FACT_COLUMNS
        ]
    )


def punctuality_aggs(cfg: RailConfig = DEFAULT, avg_name: str = "avg_delay", share_name: str = "on_time_share", rounded: bool = True) -> list[Column]:
    """Mean delay and on-time share over measured rows (NULL delays are skipped)."""
    d = F.col("delay_minutes")
    avg, share = F.avg(d), F.avg(on_time(d, cfg.on_time_threshold))
    if rounded:
        avg, share = round_metric(avg, 1), round_metric(share, 3)
    return [avg.alias(avg_name), share.alias(share_name)]


def daily_passage_summary(passages: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per day, signature, station name, direction and train type: trains, passages, cancellations, delay, share.

    Two aggregation levels replace the distinct counts: first per group and
    train (spreading a busy station over its trains), then per group.
    """
    d = F.col("delay_minutes")
    per_train = passages.groupBy(*SUMMARY_KEY, "train_ident").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("canceled").cast("int")).alias("any_cancelled"),
        F.sum(d).alias("sum_delay"),
        F.count(d).alias("n_measured"),
        F.sum(on_time(d, cfg.on_time_threshold)).alias("n_on_time"),
    )
    grouped = per_train.groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("n_trains"),
        F.sum("n").alias("n_passages"),
        F.count(F.when(F.col("any_cancelled") == 1, True)).alias("n_cancelled"),
        F.sum("sum_delay").alias("sum_delay"),
        F.sum("n_measured").alias("n_measured"),
        F.sum("n_on_time").alias("n_on_time"),
    )
    measured = F.col("n_measured") > 0
    return grouped.select(
        *SUMMARY_KEY,
        "n_trains",
        "n_passages",
        "n_cancelled",
        F.when(measured, round_metric(F.col("sum_delay") / F.col("n_measured"), 1)).alias("avg_delay_min"),
        F.when(measured, round_metric(F.col("n_on_time") / F.col("n_measured"), 3)).alias("pct_on_time"),
    )
