"""Declared schemas of the landed source records and of the lake's raw tables."""

from __future__ import annotations

from pyspark.sql import types as T

from railstats.functions.naming import snake_case

LOCATION = T.StructType(
    [
        T.StructField("LocationName", T.StringType()),
        T.StructField("Priority", T.LongType()),
        T.StructField("Order", T.LongType()),
    ]
)
CODED_TEXT = T.StructType(
    [
        T.StructField("Code", T.StringType()),
        T.StructField("Description", T.StringType()),
    ]
)

# Fields of one TrainAnnouncement element, as the source names them.
ANNOUNCEMENT_FIELDS = T.StructType(
    [
        T.StructField("ActivityId", T.StringType()),
        T.StructField("ActivityType", T.StringType()),
        T.StructField("Advertised", T.BooleanType()),
        T.StructField("AdvertisedTimeAtLocation", T.StringType()),
        T.StructField("AdvertisedTrainIdent", T.StringType()),
        T.StructField("Canceled", T.BooleanType()),
        T.StructField("Deleted", T.BooleanType()),
        T.StructField("Deviation", T.ArrayType(CODED_TEXT)),
        T.StructField("EstimatedTimeAtLocation", T.StringType()),
        T.StructField("EstimatedTimeIsPreliminary", T.BooleanType()),
        T.StructField("FromLocation", T.ArrayType(LOCATION)),
        T.StructField("InformationOwner", T.StringType()),
        T.StructField("LocationSignature", T.StringType()),
        T.StructField("ModifiedTime", T.StringType()),
        T.StructField("Operator", T.StringType()),
        T.StructField("OtherInformation", T.ArrayType(CODED_TEXT)),
        T.StructField("PlannedEstimatedTimeAtLocation", T.StringType()),
        T.StructField("ProductInformation", T.ArrayType(CODED_TEXT)),
        T.StructField("ScheduledDepartureDateTime", T.StringType()),
        T.StructField("TimeAtLocation", T.StringType()),
        T.StructField("TimeAtLocationWithSeconds", T.StringType()),
        T.StructField("ToLocation", T.ArrayType(LOCATION)),
        T.StructField("TrackAtLocation", T.StringType()),
        T.StructField("TrainOwner", T.StringType()),
        T.StructField("TypeOfTraffic", T.ArrayType(CODED_TEXT)),
        T.StructField("ViaToLocation", T.ArrayType(LOCATION)),
    ]
)

# Announcement fields that carry ISO-8601 time texts; they are parsed to instants.
ANNOUNCEMENT_TIME_FIELDS = frozenset(
    {
        "AdvertisedTimeAtLocation",
        "EstimatedTimeAtLocation",
        "ModifiedTime",
        "PlannedEstimatedTimeAtLocation",
        "ScheduledDepartureDateTime",
        "TimeAtLocation",
        "TimeAtLocationWithSeconds",
    }
)

# Business key of an announcement, in source names and in lake names.
ANNOUNCEMENT_KEY_SOURCE = (
    "AdvertisedTrainIdent",
    "LocationSignature",
    "ActivityType",
    "AdvertisedTimeAtLocation",
)
ANNOUNCEMENT_KEY = tuple(snake_case(f) for f in ANNOUNCEMENT_KEY_SOURCE)

# Landing metadata kept on every row: the poll and the element's position in its response.
LANDING_FIELDS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("element_no", T.LongType()),
    ]
)
LANDING_ORDER = ("poll_id", "element_no")

# One landed announcement row: landing metadata plus the element's fields.
LANDED_ANNOUNCEMENT = T.StructType(list(LANDING_FIELDS.fields) + list(ANNOUNCEMENT_FIELDS.fields))

STATION_GEOMETRY = T.StructType(
    [
        T.StructField("SWEREF99TM", T.StringType()),
        T.StructField("WGS84", T.StringType()),
    ]
)
STATION_FIELDS = T.StructType(
    [
        T.StructField("AdvertisedLocationName", T.StringType()),
        T.StructField("AdvertisedShortLocationName", T.StringType()),
        T.StructField("CountyNo", T.ArrayType(T.LongType())),
        T.StructField("LocationSignature", T.StringType()),
        T.StructField("Advertised", T.BooleanType()),
        T.StructField("Deleted", T.BooleanType()),
        T.StructField("ModifiedTime", T.StringType()),
        T.StructField("Geometry", STATION_GEOMETRY),
    ]
)


def response_envelope(object_type: str, element: T.StructType) -> T.StructType:
    """``{"RESPONSE": {"RESULT": [{<object_type>: [element, ...]}]}}``."""
    result = T.StructType([T.StructField(object_type, T.ArrayType(element))])
    return T.StructType(
        [T.StructField("RESPONSE", T.StructType([T.StructField("RESULT", T.ArrayType(result))]))]
    )


STATION_RESPONSE = response_envelope("TrainStation", STATION_FIELDS)
ANNOUNCEMENT_RESPONSE = response_envelope("TrainAnnouncement", ANNOUNCEMENT_FIELDS)

LANDED_STATION_RESPONSE = T.StructType(
    [T.StructField("poll_id", T.LongType()), T.StructField("body", T.StringType())]
)

LANDED_ANNOUNCEMENT_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("first_element_no", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

POLL_LOG = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("resource", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("window_from", T.StringType()),
        T.StructField("window_to", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("landing_path", T.StringType()),
    ]
)
