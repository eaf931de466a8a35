"""Model jobs: staging, the train dimension, the passage fact and the daily
summary, plus the lake jobs that rebuild, check and publish them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railstats.config import DEFAULT, RUN_DATES, RailConfig
from railstats.operators.children import split_child_tables
from railstats.operators.filters import filter_rich_rows, resolve_window
from railstats.plans import facts, models, raw
from railstats.plans.dashboard import write_dashboard
from railstats.plans.lake import Lake, read_published
from railstats.session import cut_lineage, fresh_dir
from railstats.sources.landed import LandedTables


def _staged(spark: SparkSession, folder: str, stations, cfg: RailConfig) -> DataFrame:
    return facts.staged_from_landed(LandedTables(spark, folder).announcement_polls(), stations, cfg)


def _fact(spark: SparkSession, folder: str, stations, cfg: RailConfig) -> DataFrame:
    t = LandedTables(spark, folder)
    return facts.facts_from_landed(t.announcement_polls(), t.station_responses(), stations, cfg)


def stage_announcements(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Staged announcements: the watched stations' current rows flattened to fifteen columns."""
    current = raw.rebuild_raw_announcements(LandedTables(spark, folder).announcement_polls(), cfg)
    return models.stage_announcements(current)


def stage_from_child_tables(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Staged announcements from a store that keeps the arrays as child tables, which this job writes first."""
    store = fresh_dir(spark, "child-tables")
    current = cut_lineage(raw.rebuild_raw_announcements(LandedTables(spark, folder).announcement_polls(), cfg))
    current.drop(*[f.name for f in current.schema.fields if isinstance(f.dataType, ArrayType)]).write.parquet(f"{store}/train_announcements")
    children = split_child_tables(current)
    for name, rows in children.items():
        rows.write.parquet(f"{store}/{name}")
    stored = {name: spark.read.parquet(f"{store}/{name}") for name in ("train_announcements", *children)}
    return models.stage_from_child_tables(stored["train_announcements"], stored)


def stage_stations(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Staged live stations with parsed coordinates."""
    return models.stage_stations(raw.load_stations(LandedTables(spark, folder).station_responses(), cfg))


def train_dimension(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """One row per train and operating day with its attributes and train type (watched stations)."""
    return models.train_dimension(_staged(spark, folder, cfg.watched_stations, cfg), cfg)


def passage_facts(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The passage fact at the watched stations."""
    return _fact(spark, folder, cfg.watched_stations, cfg)


def network_passage_facts(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The passage fact for every station in the landed data."""
    return _fact(spark, folder, None, cfg)


def daily_passage_summary(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The daily summary at the watched stations."""
    return models.daily_passage_summary(passage_facts(spark, folder, cfg), cfg)


def network_daily_summary(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The daily summary over every station."""
    return models.daily_passage_summary(network_passage_facts(spark, folder, cfg), cfg)


def train_dimension_conflicts(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Train-days whose rich rows disagree on operator or product, with the values the dimension picks."""
    rich = filter_rich_rows(_staged(spark, folder, cfg.watched_stations, cfg))
    return (
        rich.groupBy("train_ident", "operating_day")
        .agg(
            F.count_distinct("operator").alias("n_operators"),
            F.count_distinct("product_name").alias("n_products"),
            F.min("operator").alias("chosen_operator"),
            F.min("product_name").alias("chosen_product"),
        )
        .where((F.col("n_operators") > 1) | (F.col("n_products") > 1))
    )


# ---- lake jobs ----------------------------------------------------------------


def rebuilt_lake(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT, max_poll: int | None = None) -> Lake:
    """A fresh lake holding the raw tables rebuilt from every landed poll (below ``max_poll`` if given)."""
    t = LandedTables(spark, folder)
    lake = Lake(spark, fresh_dir(spark, "lake"), cfg)
    lake.load_stations(t.station_responses())
    polls = t.announcement_polls()
    if max_poll is not None:
        polls = polls.where(F.col("poll_id") < max_poll)
    lake.load_announcements(polls, None, cfg.watched_stations)
    return lake


def build_marts(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Rebuild the marts from a raw lake, run the quality checks, and return the stored fact."""
    lake = rebuilt_lake(spark, folder, cfg)
    fact = lake.build_marts()
    lake.quality_checks().collect()
    return fact


def quality_checks(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """All ten data-quality assertions on freshly built marts."""
    lake = rebuilt_lake(spark, folder, cfg)
    lake.build_marts()
    return lake.quality_checks()


def publish_snapshot(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Publish the four reader tables of freshly built marts; rows per published copy."""
    lake = rebuilt_lake(spark, folder, cfg)
    lake.build_marts()
    return lake.publish_snapshot(lake.path("published"))


def build_dashboard(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Publish freshly built marts and write all dashboard reports from the copy; rows per report and choice of day."""
    lake = rebuilt_lake(spark, folder, cfg)
    lake.build_marts()
    lake.publish_snapshot(lake.path("published"))
    return write_dashboard(read_published(spark, lake.path("published"), "passages"), lake.path("dashboard"), cfg)


def daily_refresh(spark: SparkSession, folder: str, as_of: date = RUN_DATES.as_of, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The daily run: stations, default window, marts, quality checks, snapshot; rows per published table.

    Quality failures are reported in the returned checks, not raised.
    """
    t = LandedTables(spark, folder)
    lake = Lake(spark, fresh_dir(spark, "lake"), cfg)
    lake.load_stations(t.station_responses())
    lake.load_announcements(t.announcement_polls(), resolve_window(as_of, tz=cfg.tz), cfg.watched_stations)
    lake.build_marts()
    lake.write_whole(lake.quality_checks(), "mart/quality_checks")
    return lake.publish_snapshot(lake.path("published"))


def scan_published(spark: SparkSession, folder: str, name: str = "passages", cfg: RailConfig = DEFAULT) -> DataFrame:
    """Publish freshly built marts and open one reader table, ``passages`` or ``daily``, from the copy."""
    lake = rebuilt_lake(spark, folder, cfg)
    lake.build_marts()
    lake.publish_snapshot(lake.path("published"))
    return read_published(spark, lake.path("published"), name)


def incremental_fact_refresh(
    spark: SparkSession, folder: str, from_poll: int = RUN_DATES.incremental_from_poll, cfg: RailConfig = DEFAULT
) -> DataFrame:
    """Merge the polls from ``from_poll`` on into a built lake and recompute only the days they changed."""
    lake = rebuilt_lake(spark, folder, cfg, max_poll=from_poll)
    lake.build_marts()
    newer = LandedTables(spark, folder).announcement_polls().where(F.col("poll_id") >= from_poll)
    return lake.build_marts(lake.load_announcements(newer, None, cfg.watched_stations).changed_days)
