"""The lake: raw, mart and published Parquet tables under one root.

Raw announcements, their child tables and the marts are partitioned by
operating day. A load reads only the days its rows fall on, merges, and
rewrites only those days (dynamic partition overwrite); the merged rows are
checkpointed first, because they are computed from the very files being
replaced. The small stations table is rewritten whole the same way; rejected
rows are appended. One writer at a time is assumed.

Lists of operating days are held by the Spark driver: there is one entry per
calendar day, however many rows a day has.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from railstats.config import DEFAULT, RailConfig
from railstats.operators.children import CHILD_ARRAYS, split_child_tables
from railstats.operators.filters import LoadWindow
from railstats.operators.retyping import as_read, as_stored
from railstats.operators.upsert import align_columns, at_marked_positions, latest_by_key, mark_positions
from railstats.operators.validate import quarantine
from railstats.plans.models import (
    DIMENSION_COLUMNS,
    FACT_COLUMNS,
    SUMMARY_COLUMNS,
    daily_passage_summary,
    passage_facts,
    stage_announcements,
    stage_stations,
    train_dimension,
)
from railstats.plans.quality import quality_checks
from railstats.plans.raw import STATION_COLUMNS, load_candidates, station_candidates, with_operating_day
from railstats.schemas import ANNOUNCEMENT_KEY, LANDING_ORDER
from railstats.session import cut_lineage

DAY = "operating_day"
_SRC = "_from_batch"

RAW_ANNOUNCEMENTS = "raw/train_announcements"
RAW_SCHEMA = "raw/train_announcements_schema"
RAW_STATIONS = "raw/train_stations"
QUARANTINE = "raw/quarantine"
DIM = "mart/dim_trains"
FACT = "mart/fct_train_passages"
SUMMARY = "mart/agg_passages_daily"
PUBLISHED = ("fct_train_passages", "agg_passages_daily", "dim_trains", "stg_train_stations")


class Merge(NamedTuple):
    """What a merge did: the days its rows fall on, those it changed, and the announcements it put there."""

    days: list[date]
    changed_days: list[date]
    n_rows: int


def distinct_days(df: DataFrame) -> list[date]:
    return sorted(r[0] for r in df.select(DAY).distinct().collect())


@dataclass
class Lake:
    """Tables of one lake root (any Hadoop file system path)."""

    spark: SparkSession
    root: str
    cfg: RailConfig = DEFAULT

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, table: str, schema: T.StructType | None = None, **options) -> DataFrame | None:
        """The stored table, or None when it has never been written.

        Give the ``schema`` of tables whose files differ in columns.
        """
        try:
            reader = self.spark.read.options(**options)
            return (reader if schema is None else reader.schema(schema)).parquet(self.path(table))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    def read_days(self, table: str, required: str) -> DataFrame | None:
        """A table written by :meth:`write_days` with ``days``, without the rows that only mark a day."""
        stored = self.read(table)
        return None if stored is None else stored.where(F.col(required).isNotNull())

    def write_days(self, df: DataFrame, table: str, days: Sequence[date] = ()) -> None:
        """Rewrite only the operating-day partitions present in ``df``, and those of ``days``.

        Overwriting replaces a partition only if there are rows for it. So each
        of ``days`` gets a row with nothing but its day, which clears a day
        that has no rows left; :meth:`read_days` leaves these rows out.

        ``REBALANCE`` on the day lets adaptive execution split a large day
        into advisory-sized tasks (and files) instead of one task per day.
        """
        if days:
            marks = self.spark.createDataFrame([(d,) for d in days], f"{DAY} date")
            df = df.unionByName(marks, allowMissingColumns=True)
        (
            df.hint("rebalance", DAY)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(self.path(table))
        )

    def add_to_days(self, df: DataFrame, table: str) -> None:
        """Add rows to the operating-day partitions, whose stored rows stay."""
        df.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(self.path(table))

    def write_whole(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    # ---- raw announcements -------------------------------------------------

    def _raw_schema(self) -> T.StructType:
        """Columns of all raw announcement files, from the newest entry of the table that records them."""
        recorded = self.read(RAW_SCHEMA)
        if recorded is None:
            # A new lake, or one from before schemas were recorded.
            stored = self.read(RAW_ANNOUNCEMENTS, mergeSchema=True)
            return T.StructType() if stored is None else as_stored(stored, T.StructType())[1]
        return T.StructType.fromJson(json.loads(recorded.orderBy(F.desc("size")).first()["schema"]))

    def raw_announcements(self) -> DataFrame | None:
        """The current announcements, with one column per field that was ever loaded."""
        stored = self.read(RAW_ANNOUNCEMENTS, self._raw_schema())
        return None if stored is None else as_read(stored)

    def merge_announcements(self, batch: DataFrame, days: list[date] | None = None) -> Merge:
        """Merge normalised rows, which carry ``operating_day``, into the raw table and its child tables.

        A stored row is replaced only by a newer row of its key; a replayed row
        (same poll and position) is no change. Fields that are new, or come with
        another type than before, get columns of their own. Only the days the batch falls on
        are read, and only changed ones rewritten. Child tables are rewritten
        for all days of the batch: if a run failed after the raw table was
        written, its repetition finds no change there but still completes them.
        Give the ``days`` of the batch if they are known.
        """
        days = distinct_days(batch) if days is None else days
        if not days:
            return Merge([], [], 0)
        known = self._raw_schema()
        rows, schema = as_stored(batch, known)
        if schema != known:
            # Before the rows, so that a failure in between leaves no column unknown.
            # A schema only grows, so the longest entry is the newest.
            entry = self.spark.createDataFrame([(len(schema.json()), schema.json())], "size long, schema string")
            entry.coalesce(1).write.mode("append").parquet(self.path(RAW_SCHEMA))
        rows = rows.withColumn(_SRC, F.lit(1))
        stored = self.read(RAW_ANNOUNCEMENTS, schema)
        if stored is not None:
            rows = stored.where(F.col(DAY).isin(days)).withColumn(_SRC, F.lit(0)).unionByName(rows, allowMissingColumns=True)
        merged = cut_lineage(_latest_prefer_stored(rows))
        changes = merged.where(F.col(_SRC) == 1).groupBy(DAY).count().collect()
        changed_days = sorted(r[DAY] for r in changes)
        merged = merged.drop(_SRC)
        if changed_days:
            self.write_days(align_columns(merged.where(F.col(DAY).isin(changed_days)), ANNOUNCEMENT_KEY), RAW_ANNOUNCEMENTS)
        for name, rows in split_child_tables(as_read(merged), extra=[DAY]).items():
            self.write_days(rows, f"raw/{name}", days)
        return Merge(days, changed_days, sum(r["count"] for r in changes))

    def child_table(self, name: str) -> DataFrame | None:
        """Elements of one array, or None before the first load."""
        return self.read_days(f"raw/train_announcements__{name}", "list_idx")

    def load_announcements(
        self,
        landed: DataFrame,
        window: LoadWindow | None,
        stations: Sequence[str] | None = DEFAULT.watched_stations,
    ) -> Merge:
        """Validate, normalise, filter and merge landed rows (all stations when None).

        Failing rows go to the quarantine table instead of the lake. Most landed rows
        are replaced by newer ones of the same load. Keys and positions alone tell which,
        so only the others are sorted and moved with all their columns.
        """
        self.merge_quarantine(quarantine(landed, self.cfg))

        def candidates(rows: DataFrame) -> DataFrame:
            return with_operating_day(load_candidates(rows, stations, window, self.cfg), cfg=self.cfg)

        keys = candidates(landed).select(*ANNOUNCEMENT_KEY, *LANDING_ORDER, DAY)
        newest = cut_lineage(mark_positions(latest_by_key(keys, ANNOUNCEMENT_KEY), F.collect_set(DAY).alias("days")))
        days = distinct_days(newest.select(F.explode("days").alias(DAY)))
        return self.merge_announcements(candidates(at_marked_positions(landed, newest.drop("days"))), days)

    def merge_quarantine(self, rejected: DataFrame) -> None:
        """Append the rejected rows that are not stored yet."""
        stored = self.read(QUARANTINE)
        if stored is not None:
            rejected = rejected.join(stored.select(*LANDING_ORDER), list(LANDING_ORDER), "left_anti")
        rejected.write.mode("append").parquet(self.path(QUARANTINE))

    def quarantined(self) -> DataFrame:
        return self.read(QUARANTINE)

    # ---- stations ---------------------------------------------------------

    def raw_stations(self) -> DataFrame | None:
        return self.read(RAW_STATIONS)

    def merge_stations(self, candidates: DataFrame) -> DataFrame:
        """Upsert station elements by signature (newest poll, later position wins); no history is kept."""
        stored = self.raw_stations()
        union = candidates if stored is None else stored.unionByName(candidates)
        merged = cut_lineage(latest_by_key(union, ["location_signature"]).select(*STATION_COLUMNS))
        self.write_whole(merged, RAW_STATIONS)
        return merged

    def load_stations(self, responses: DataFrame) -> int:
        """Upsert the configured county's stations; returns the rows of the table after it."""
        return self.merge_stations(station_candidates(responses, self.cfg)).count()

    # ---- marts ------------------------------------------------------------

    def staged_announcements(self) -> DataFrame:
        raw = self.raw_announcements()
        return stage_announcements(raw)

    def staged_stations(self) -> DataFrame:
        return stage_stations(self.raw_stations())

    def build_marts(self, days: Sequence[date] | None = None) -> DataFrame:
        """Rebuild dimension, fact and summary from the raw tables; returns the stored fact.

        With ``days`` only those operating days are recomputed and rewritten.
        """
        staged, stations = self.staged_announcements(), self.staged_stations()
        staged.createOrReplaceTempView("stg_train_announcements")
        stations.createOrReplaceTempView("stg_train_stations")
        if days is None:
            self.write_whole_days(train_dimension(staged, self.cfg), DIM)
            self.write_whole_days(passage_facts(staged, stations, self.cfg), FACT)
            self.write_whole_days(daily_passage_summary(self.fact(), self.cfg), SUMMARY)
        elif days:
            staged = staged.where(F.col(DAY).isin(list(days)))
            self.write_days(train_dimension(staged, self.cfg), DIM, days)
            self.write_days(passage_facts(staged, stations, self.cfg), FACT)
            self.write_days(daily_passage_summary(self.fact().where(F.col(DAY).isin(list(days))), self.cfg), SUMMARY)
        return self.fact()

    def write_whole_days(self, df: DataFrame, table: str) -> None:
        """Replace the whole table, partitioned by day."""
        df.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(self.path(table))

    def fact(self) -> DataFrame:
        return self.read(FACT).select(*FACT_COLUMNS)

    def dimension(self) -> DataFrame:
        return self.read_days(DIM, "train_ident").select(*DIMENSION_COLUMNS)

    def summary(self) -> DataFrame:
        return self.read(SUMMARY).select(*SUMMARY_COLUMNS)

    def quality_checks(self) -> DataFrame:
        return quality_checks(self.fact(), self.dimension(), self.summary(), self.staged_stations(), self.cfg)

    # ---- publishing -------------------------------------------------------

    def publish_snapshot(self, out: str) -> DataFrame:
        """Copy the four reader tables to ``out``, replacing older copies; count rows from the copies."""
        sources = {
            "fct_train_passages": self.fact(),
            "agg_passages_daily": self.summary(),
            "dim_trains": self.dimension(),
            "stg_train_stations": self.staged_stations(),
        }
        counts = []
        for name in PUBLISHED:
            target = f"{out.rstrip('/')}/{name}"
            sources[name].write.mode("overwrite").parquet(target)
            counts.append((name, self.spark.read.parquet(target).count()))
        return self.spark.createDataFrame(counts, "table_name string, n_rows bigint")


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read a published table: ``passages`` (the fact) or ``daily`` (the summary)."""
    tables = {"passages": "fct_train_passages", "daily": "agg_passages_daily"}
    return spark.read.parquet(f"{out.rstrip('/')}/{tables.get(name, name)}")


def _latest_prefer_stored(union: DataFrame) -> DataFrame:
    """Per key the newest row; on an exact replay the stored copy wins, so it is not counted as a change.

    Rows read from response files carry the file's ``response_id``: of an element
    that landed in several files, the highest counts.
    """
    order = [F.col(c).desc() for c in (*LANDING_ORDER, "response_id") if c in union.columns]
    w = Window.partitionBy(*ANNOUNCEMENT_KEY).orderBy(*order, F.col(_SRC).asc())
    return union.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def raw_output(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored raw rows in the published column order (partition column dropped)."""
    return align_columns(df.drop(DAY), columns)
