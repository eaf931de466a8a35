"""Physical plan checks: built-in expressions only, broadcast station joins, pruned scans, one shuffle to the fact."""

from railstats.jobs import marts, reports
from railstats.operators.filters import apply_window, resolve_window
from datetime import date


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_one_shuffle_and_broadcasts(spark, sample):
    p = plan(marts.passage_facts(spark, sample))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert p.count("BroadcastHashJoin") == 3
    fact_side = p.split("BroadcastExchange")[0]
    assert fact_side.count("Exchange hashpartitioning") == 1


def test_scan_prunes_columns_and_pushes_station_filter(spark, sample):
    p = plan(reports.punctuality_by_day(spark, sample))
    assert "PushedFilters: [In(LocationSignature" in p
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "OtherInformation" not in read_schema and "Deviation" not in read_schema


def test_partitioned_table_window_prunes_days(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("days")) + "/t"
    spark.range(10).selectExpr("id", "date_add(DATE'2026-03-25', cast(id as int)) AS operating_day", "timestamp_seconds(1774742400 + id * 86400) AS ts").write.partitionBy("operating_day").parquet(path)
    df = apply_window(spark.read.parquet(path), "ts", resolve_window(date(2026, 3, 29)), "operating_day")
    assert "PartitionFilters: [isnotnull(operating_day" in plan(df)
