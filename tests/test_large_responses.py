"""Response bodies of a megabyte, a thousand of them to a Parquet page (the bodies here are made up and short)."""

import json

from railstats.schemas import LANDED_ANNOUNCEMENT_RESPONSE
from railstats.session import fresh_dir
from railstats.sources import responses


def made_up_bodies(spark, n):
    body = json.dumps({"RESPONSE": {"RESULT": [{"TrainAnnouncement": [{"AdvertisedTrainIdent": "1", "Level": 2}]}]}})
    return spark.createDataFrame([(i, 7, i, body) for i in range(n)], LANDED_ANNOUNCEMENT_RESPONSE)


def test_few_tasks_read_bodies_and_many_get_them(spark):
    path = fresh_dir(spark, "bodies")
    made_up_bodies(spark, 100).repartition(8).write.parquet(path)
    spread = responses.spread_bodies(spark.read.parquet(path))
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert f"Repartition {max(1, spark.sparkContext.defaultParallelism // 4)}, false" in plan
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(r.response_id for r in spread.collect()) == list(range(100))


def test_landed_bodies_are_single_compressed_files(spark):
    path = fresh_dir(spark, "landing")
    bodies = made_up_bodies(spark, 3)
    responses.land_announcement_bodies(bodies, path)
    files = spark.read.text(path, wholetext=True).inputFiles()
    assert len(files) == 3 and all(f.endswith(".txt.gz") for f in files)
    read = responses.read_announcement_bodies(spark, path)
    assert sorted((*r[:3], r.body.rstrip("\n")) for r in read.collect()) == sorted(tuple(r) for r in bodies.collect())


def test_stored_files_hold_few_bodies(spark):
    bodies = made_up_bodies(spark, 70)
    stored = responses.store_bodies(bodies, fresh_dir(spark, "stored"))
    per_file = stored.select("_metadata.file_path").groupBy("file_path").count()
    assert max(r["count"] for r in per_file.collect()) <= 16
    assert sorted(stored.collect()) == sorted(bodies.collect())


def test_bodies_are_parsed_once_with_all_fields(spark):
    rows = responses.store_elements(made_up_bodies(spark, 2))
    assert "from_json" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.element_no, r.AdvertisedTrainIdent, r.Level) for r in rows.collect()) == [(0, "1", 2), (1, "1", 2)]


def test_few_bodies_are_read_at_once(spark, monkeypatch):
    before, during = spark.conf.get(responses.ROWS_AT_ONCE), []
    spread = responses.spread_bodies
    monkeypatch.setattr(responses, "spread_bodies", lambda r: during.append(spark.conf.get(responses.ROWS_AT_ONCE)) or spread(r))
    responses.store_bodies(made_up_bodies(spark, 3), fresh_dir(spark, "stored"))
    assert (during, spark.conf.get(responses.ROWS_AT_ONCE)) == (["16"], before)
