"""Scalar column expressions of the passage model.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.timefn import minutes_between


def effective_time(actual: Column, estimated: Column) -> Column:
    """The actual time, else the estimate, else NULL."""
    return F.coalesce(actual, estimated)


def delay_minutes(advertised: Column, effective: Column) -> Column:
    """Signed delay in minutes, late positive; NULL without an effective time."""
    return minutes_between(advertised, effective)


def on_time(delay: Column, threshold: int = DEFAULT.on_time_threshold) -> Column:
    """1 when the delay is at most ``threshold`` minutes (early included), 0 when later, NULL when unmeasured."""
    return (delay <= F.lit(threshold)).cast("int")


def delay_bucket(delay: Column, cfg: RailConfig = DEFAULT) -> Column:
    """Delay interval label of the delay distribution report; NULL for NULL."""
    expr = None
    for upper, label in cfg.delay_buckets:
        cond = delay <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(delay.isNotNull(), F.lit(cfg.delay_bucket_overflow))


def direction(to_signature: Column, cfg: RailConfig = DEFAULT) -> Column:
    """Direction label from the destination signature; NULL for any other code."""
    expr = None
    for codes, label in cfg.direction_rules:
        cond = to_signature.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _icontains(c: Column, needle: str) -> Column:
    return F.lower(c).contains(needle.lower())


def train_type(product: Column, traffic: Column, operator: Column) -> Column:
    """Train type from product, traffic type and operator, first match, ignoring case.

    Case folding covers å, ä and ö; text is not Unicode-normalised, so a
    decomposed å does not match.
    """
    return (
        F.when(_icontains(product, "pågatåg"), F.lit("Pågatåg"))
        .when(_icontains(product, "öresund"), F.lit("Öresundståg"))
        .when(_icontains(traffic, "gods") | _icontains(operator, "cargo"), F.lit("Godståg"))
        .when(product.isNotNull(), product)
        .otherwise(F.lit("Övrigt"))
    )


# WKT point text: longitude right after the exact prefix 'POINT (' up to a space;
# latitude between a space and the closing parenthesis.
LONGITUDE_PATTERN = r"POINT \(([-0-9.]+) "
LATITUDE_PATTERN = r" ([-0-9.]+)\)"


def point_coordinates(wkt: Column) -> tuple[Column, Column]:
    """(longitude, latitude) extracted independently from WKT text; no match or a bad number gives NULL."""
    lon = F.regexp_extract(wkt, LONGITUDE_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(wkt, LATITUDE_PATTERN, 1).try_cast("double")
    return lon, lat


def round_metric(x: Column, digits: int) -> Column:
    """Round half away from zero on the shortest decimal form of the double (201/400 to 3 places is 0.503)."""
    return F.round(x, digits)


def first_element(arr: Column, field: str) -> Column:
    """Field of element 0 of an array, by position; NULL for a NULL or empty array."""
    return F.get(arr, 0).getField(field)
