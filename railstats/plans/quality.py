"""Data-quality assertions on the marts.

Each table is scanned once: all not-null and accepted-value counts of a table
are conditional counts in a single aggregate, then unpivoted to one row per
assertion. Station coverage is an anti-join of the used codes against the
live station dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.operators.joins import unmatched_keys

NOT_NULL_RULES = (
    ("fct_train_passages", ("train_ident", "location_signature", "advertised_time")),
    ("dim_trains", ("train_ident", "train_type")),
    ("agg_passages_daily", ("operating_day",)),
)


def accepted_value_rules(cfg: RailConfig = DEFAULT) -> tuple:
    return (
        ("location_signature", cfg.watched_stations),
        ("activity_type", cfg.accepted_activities),
        ("direction", cfg.accepted_directions),
    )


def _unpivot(counts: DataFrame, columns: list[str], label: str, value: str) -> DataFrame:
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias(label), F.col(c).cast("bigint").alias(value)) for c in columns]))
    )


def check_not_null(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, n_violations (rows where it is NULL)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(counts, list(columns), "column_name", "n_violations").select(
        F.lit(table_name).alias("table_name"), "column_name", "n_violations"
    )


def check_accepted_values(df: DataFrame, rules: tuple) -> DataFrame:
    """One row per rule: column_name, n_violations (non-NULL values outside the list; NULL passes)."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(c) for c, values in rules]
    )
    return _unpivot(counts, [c for c, _ in rules], "column_name", "n_violations")


def used_signatures(passages: DataFrame) -> DataFrame:
    """Distinct non-NULL codes used as station, origin or destination, from one scan."""
    codes = F.explode(F.array("location_signature", "from_signature", "to_signature")).alias("signature")
    return passages.select(codes).where(F.col("signature").isNotNull()).distinct()


def check_station_coverage(passages: DataFrame, stations: DataFrame) -> DataFrame:
    """Used codes with no live station record; any row is a failure."""
    return unmatched_keys(used_signatures(passages), stations, "signature", "location_signature")


def not_null_checks(fact: DataFrame, dim: DataFrame, summary: DataFrame) -> DataFrame:
    tables = {"fct_train_passages": fact, "dim_trains": dim, "agg_passages_daily": summary}
    out = None
    for name, cols in NOT_NULL_RULES:
        part = check_not_null(tables[name], list(cols), name)
        out = part if out is None else out.unionByName(part)
    return out


def quality_checks(fact: DataFrame, dim: DataFrame, summary: DataFrame, stations: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """All ten assertions: check_name, n_violations, passed. Failures are reported, not raised."""
    nn = not_null_checks(fact, dim, summary).select(
        F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias("check_name"), "n_violations"
    )
    av = check_accepted_values(fact, accepted_value_rules(cfg)).select(
        F.concat(F.lit("accepted_values:fct_train_passages."), "column_name").alias("check_name"), "n_violations"
    )
    cov = check_station_coverage(fact, stations).agg(F.count(F.lit(1)).alias("n_violations")).select(
        F.lit("station_coverage").alias("check_name"), "n_violations"
    )
    return nn.unionByName(av).unionByName(cov).withColumn("passed", F.col("n_violations") == 0)
