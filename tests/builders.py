"""Builders of small landed inputs for tests (all rows are made up for the tests)."""

from __future__ import annotations

import json

from railstats.schemas import LANDED_ANNOUNCEMENT, LANDED_STATION_RESPONSE

FIELDS = [f.name for f in LANDED_ANNOUNCEMENT.fields]


def loc(*codes):
    return [{"LocationName": c, "Priority": i + 1, "Order": i} for i, c in enumerate(codes)]


def coded(*texts):
    return [{"Code": None, "Description": t} for t in texts]


def announcement(poll_id, element_no, train, station, activity, advertised, **extra):
    row = {f: None for f in FIELDS}
    row.update(
        poll_id=poll_id,
        element_no=element_no,
        AdvertisedTrainIdent=train,
        LocationSignature=station,
        ActivityType=activity,
        AdvertisedTimeAtLocation=advertised,
    )
    row.update(extra)
    return row


def landed(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], LANDED_ANNOUNCEMENT)


def station(signature, name, wgs84=None, deleted=False, county=(12,), advertised=True, omit_deleted=False):
    e = {"LocationSignature": signature, "AdvertisedLocationName": name, "CountyNo": list(county), "Advertised": advertised}
    if not omit_deleted:
        e["Deleted"] = deleted
    if wgs84 is not None:
        e["Geometry"] = {"WGS84": wgs84, "SWEREF99TM": "POINT (1 2)"}
    return e


def station_body(elements):
    return json.dumps({"RESPONSE": {"RESULT": [{"TrainStation": elements}]}})


def responses(spark, bodies):
    return spark.createDataFrame(list(bodies), LANDED_STATION_RESPONSE)
