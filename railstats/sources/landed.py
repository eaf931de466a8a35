"""Readers for landed source data.

Landed announcement rows, landed station response bodies and the poll log
are Parquet tables. Each reader takes a path and returns a lazy DataFrame
whose known fields have their declared types; columns are pruned and filters
pushed into the Parquet scan by Catalyst as later steps ask for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railstats.operators.normalize import conform
from railstats.schemas import LANDED_ANNOUNCEMENT, LANDED_ANNOUNCEMENT_RESPONSE, LANDED_STATION_RESPONSE, POLL_LOG


def read_announcement_polls(spark: SparkSession, path: str) -> DataFrame:
    """Landed announcement rows (one per response element), source field names."""
    return conform(spark.read.parquet(path), LANDED_ANNOUNCEMENT)


def read_station_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed station response bodies: ``poll_id`` and the raw JSON ``body``."""
    return conform(spark.read.parquet(path), LANDED_STATION_RESPONSE)


def read_poll_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per poll request, successful or not."""
    return conform(spark.read.parquet(path), POLL_LOG)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class LandedTables:
    """The landed tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def announcement_polls(self) -> DataFrame:
        return read_announcement_polls(self.spark, table_path(self.folder, "announcement_polls"))

    def announcement_responses(self) -> DataFrame:
        """Landed announcement response bodies, one row per response file."""
        return conform(self.spark.read.parquet(table_path(self.folder, "announcement_responses")), LANDED_ANNOUNCEMENT_RESPONSE)

    def station_responses(self) -> DataFrame:
        return read_station_responses(self.spark, table_path(self.folder, "station_responses"))

    def poll_log(self) -> DataFrame:
        return read_poll_log(self.spark, table_path(self.folder, "poll_log"))
