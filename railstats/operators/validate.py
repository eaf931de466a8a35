"""Validation of landed announcement rows.

A row that cannot be keyed or typed is set aside in a quarantine with the
first reason it fails; every other row is loadable. The checks are plain
column predicates, evaluated in the same scan as the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.timefn import parse_instant


def _blank(c: Column) -> Column:
    """NULL, or nothing but white space."""
    return c.isNull() | c.rlike(r"^\s*$")


def rejection_reason(cfg: RailConfig = DEFAULT) -> Column:
    """First failing check of a landed announcement row (source names), NULL when it passes."""
    train = F.col("AdvertisedTrainIdent")
    station = F.col("LocationSignature")
    activity = F.col("ActivityType")
    advertised = F.col("AdvertisedTimeAtLocation")
    return (
        F.when(_blank(train), F.lit("missing train"))
        .when(_blank(station), F.lit("missing station"))
        .when(_blank(activity), F.lit("missing activity"))
        .when(_blank(advertised), F.lit("missing advertised time"))
        .when(parse_instant(advertised).isNull(), F.lit("bad advertised time"))
        .when(~activity.isin(*cfg.accepted_activities), F.lit("unknown activity"))
    )


def quarantine(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Rows that fail validation, one per (poll_id, element_no), with the reason.

    Columns: poll_id, element_no, reason, advertised_train_ident,
    location_signature, activity_type (the raw texts).
    """
    failing = landed.select(
        "poll_id",
        "element_no",
        rejection_reason(cfg).alias("reason"),
        F.col("AdvertisedTrainIdent").alias("advertised_train_ident"),
        F.col("LocationSignature").alias("location_signature"),
        F.col("ActivityType").alias("activity_type"),
    ).where(F.col("reason").isNotNull())
    # Landed copies share (poll_id, element_no); only the few failing rows are deduplicated.
    return failing.dropDuplicates(["poll_id", "element_no"])


def loadable(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Rows that pass every check."""
    return landed.where(rejection_reason(cfg).isNull())
