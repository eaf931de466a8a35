"""The tables behind the dashboard, computed from published passages.

Readers choose a day or ``%`` for all days. Reports that depend on the choice hold the
rows of every choice, told apart by ``day``; each comes from one pass over the passages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.plans import reports
from railstats.plans.models import with_day

ALL_DAYS = "%"


def dashboard_tables(passages: DataFrame, cfg: RailConfig = DEFAULT) -> dict[str, DataFrame]:
    """All nine reports by name, each with the ``day`` that was chosen."""
    station = cfg.report_station
    days = reports.operating_days(passages)
    of_day = F.col("operating_day").cast("string")
    counted = days.join(reports.trains_per_day(passages, station, cfg), "operating_day", "left").na.fill(0)
    counts = reports.train_counts(passages, station, ALL_DAYS, cfg).withColumn("day", F.lit(ALL_DAYS))
    board = with_day(reports.departure_board(passages, station), cfg).withColumn("day", F.explode(F.array(of_day, F.lit(ALL_DAYS))))
    once = {
        "operating_days": days,
        "trains_per_day": reports.trains_per_day(passages, station, cfg),
        "avg_trains_per_day": reports.avg_trains_per_day(passages, station, cfg),
        "trains_per_day_by_direction": reports.trains_per_day_by_direction(passages, station, cfg),
        "punctuality_by_day": reports.punctuality_by_day(passages, station, cfg),
        "punctuality_overall": reports.punctuality_overall(passages, station, cfg),
        "delay_distribution": reports.delay_distribution(passages, station, cfg),
    }
    return {name: table.withColumn("day", F.lit(ALL_DAYS)) for name, table in once.items()} | {
        "train_counts": counted.withColumn("day", of_day).drop("operating_day").unionByName(counts),
        "departure_board": board.drop("operating_day"),
    }


def write_dashboard(passages: DataFrame, out: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Write each report to a folder of its name under ``out``, replacing an older one; rows per ``report`` and ``day``.

    A choice of day without departures has 0 rows on the board.
    """
    spark, counts = passages.sparkSession, []
    for name, table in dashboard_tables(passages, cfg).items():
        path = f"{out.rstrip('/')}/{name}"
        table.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).groupBy("day").count().select(F.lit(name).alias("report"), "day", "count"))
    choices = reports.operating_days(passages).select(F.col("operating_day").cast("string").alias("day"))
    choices = choices.unionByName(spark.createDataFrame([(ALL_DAYS,)], "day string")).withColumn("report", F.lit("departure_board"))
    single = spark.createDataFrame([(name, ALL_DAYS) for name in dashboard_tables(passages, cfg)], "report string, day string")
    found = reduce(DataFrame.unionByName, counts)
    every = choices.unionByName(single).unionByName(found.select("report", "day")).distinct()
    return every.join(found, ["report", "day"], "left").select("report", "day", F.coalesce("count", F.lit(0)).alias("n_rows"))
