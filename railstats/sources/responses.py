"""Scans of API response envelopes.

A response is ``{"RESPONSE": {"RESULT": [{"<ObjectType>": [...]}]}}``. The scans
parse it with a declared schema and explode ``RESULT[0].<ObjectType>`` with the
element's 0-based position; a body without that array (an empty result or an
error object) gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstats.functions.naming import flat_name
from railstats.functions.timefn import parse_instant
from railstats.operators.normalize import conformed_type
from railstats.schemas import ANNOUNCEMENT_FIELDS, ANNOUNCEMENT_RESPONSE, STATION_RESPONSE, response_envelope
from railstats.session import fresh_dir, setting

# Readers take in up to 4,096 rows of a file at once, and a body may take a megabyte.
BODIES_PER_FILE = 16
ROWS_AT_ONCE = "spark.sql.parquet.columnarReaderBatchSize"


def _elements(envelope: Column, object_type: str) -> Column:
    return F.get(envelope.getField("RESPONSE").getField("RESULT"), 0).getField(object_type)


def explode_envelope(df: DataFrame, envelope: Column, object_type: str, keep: list[str]) -> DataFrame:
    """One row per element of ``RESULT[0].<object_type>``: ``keep`` columns, ``element_no``, ``e``."""
    return df.select(*keep, F.posexplode(_elements(envelope, object_type)).alias("element_no", "e")).withColumn(
        "element_no", F.col("element_no").cast("bigint")
    )


def scan_stations(responses: DataFrame) -> DataFrame:
    """Station elements of landed response bodies, all counties, duplicates within a body kept.

    Columns: poll_id, element_no, location_signature, advertised_location_name,
    advertised_short_location_name, county_no, advertised, deleted,
    modified_time (instant), geometry__wgs84, geometry__sweref99tm.
    """
    parsed = responses.select("poll_id", F.from_json("body", STATION_RESPONSE).alias("r"))
    rows = explode_envelope(parsed, F.col("r"), "TrainStation", ["poll_id"])
    e = F.col("e")
    return rows.select(
        "poll_id",
        "element_no",
        e.getField("LocationSignature").alias("location_signature"),
        e.getField("AdvertisedLocationName").alias("advertised_location_name"),
        e.getField("AdvertisedShortLocationName").alias("advertised_short_location_name"),
        e.getField("CountyNo").alias("county_no"),
        e.getField("Advertised").alias("advertised"),
        e.getField("Deleted").alias("deleted"),
        parse_instant(e.getField("ModifiedTime")).alias("modified_time"),
        e.getField("Geometry").getField("WGS84").alias(flat_name("Geometry", "WGS84")),
        e.getField("Geometry").getField("SWEREF99TM").alias(flat_name("Geometry", "SWEREF99TM")),
    )


def storable_type(found: T.DataType) -> T.DataType | None:
    """The column type for values found in JSON: fractions become doubles; None if there is no value to store."""
    if isinstance(found, T.NullType):
        return None
    if isinstance(found, T.DecimalType):
        return T.DoubleType()
    if isinstance(found, T.ArrayType):
        element = storable_type(found.elementType)
        return element and T.ArrayType(element)
    if isinstance(found, T.StructType):
        fields = [(f.name, storable_type(f.dataType)) for f in found.fields]
        return T.StructType([T.StructField(n, t) for n, t in fields if t is not None]) if any(t for _, t in fields) else None
    # Values of several types under one name are kept as their text.
    return T.StringType() if isinstance(found, T.VariantType) else found


def announcement_fields(bodies: DataFrame) -> T.StructType:
    """The declared announcement fields, followed by all others that elements of ``bodies`` carry, at any depth."""
    elements = F.try_variant_get(F.try_parse_json("body"), "$.RESPONSE.RESULT[0].TrainAnnouncement", "variant")
    ddl = bodies.agg(F.schema_of_variant_agg(elements)).first()[0]
    found = storable_type(T.DataType.fromDDL(ddl.replace("OBJECT<", "STRUCT<")))
    if not isinstance(found, T.ArrayType) or not isinstance(found.elementType, T.StructType):
        return ANNOUNCEMENT_FIELDS
    return conformed_type(found.elementType, ANNOUNCEMENT_FIELDS)


def scan_announcement_bodies(responses: DataFrame, fields: T.StructType = ANNOUNCEMENT_FIELDS) -> DataFrame:
    """Landed response bodies to landed announcement rows, with ``fields`` under their source names.

    A long response is landed in several files; ``first_element_no`` is the
    position of a file's first element in it. ``response_id`` is kept.
    """
    parsed = responses.select(
        "response_id", "poll_id", "first_element_no", F.from_json("body", response_envelope("TrainAnnouncement", fields)).alias("r")
    )
    rows = explode_envelope(parsed, F.col("r"), "TrainAnnouncement", ["response_id", "poll_id", "first_element_no"])
    return rows.select(
        "response_id",
        "poll_id",
        (F.col("first_element_no") + F.col("element_no")).alias("element_no"),
        *[F.col("e").getField(f.name).alias(f.name) for f in fields.fields],
    )


def store_elements(responses: DataFrame) -> DataFrame:
    """The elements of response bodies with every field that they carry, stored so that each body is parsed once for all uses."""
    path = fresh_dir(responses.sparkSession, "elements")
    rows = scan_announcement_bodies(responses, announcement_fields(responses))
    rows.write.parquet(path)
    return responses.sparkSession.read.schema(rows.schema).parquet(path)


def spread_bodies(responses: DataFrame) -> DataFrame:
    """The same responses, dealt out evenly to many tasks.

    A Parquet page may hold a thousand bodies of a megabyte each, and reading one of
    them unpacks them all. So only one task for every four cores reads the table.
    """
    readers = max(1, responses.sparkSession.sparkContext.defaultParallelism // 4)
    # Up to 200 partitions, a shuffle writes rows as they come and gathers none in memory.
    parts = min(200, 1 + responses.count() // 32)
    # Spark drops a coalesce right before a repartition, so a computed column stands between them.
    dealt = responses.coalesce(readers).withColumn("_part", F.xxhash64("response_id"))
    return dealt.repartition(parts, "_part").drop("_part")


def store_bodies(responses: DataFrame, path: str) -> DataFrame:
    """Store responses a few to a file, so that readers hold only a few at a time; returns what was stored."""
    with setting(responses.sparkSession, ROWS_AT_ONCE, str(BODIES_PER_FILE)):
        spread_bodies(responses).write.option("maxRecordsPerFile", BODIES_PER_FILE).parquet(path)
    return responses.sparkSession.read.schema(responses.schema).parquet(path)


def land_announcement_bodies(responses: DataFrame, path: str) -> None:
    """Write each response body as a compressed file of its own; its folder names tell the poll and position."""
    bodies = spread_bodies(responses.select("response_id", "poll_id", "first_element_no", "body"))
    with setting(responses.sparkSession, ROWS_AT_ONCE, str(BODIES_PER_FILE)):
        bodies.write.partitionBy("poll_id", "first_element_no", "response_id").option("compression", "gzip").text(path)


def read_announcement_bodies(spark: SparkSession, path: str) -> DataFrame:
    """The bodies that :func:`land_announcement_bodies` wrote, one row per file."""
    ids = ("response_id", "poll_id", "first_element_no")
    files = spark.read.text(path, wholetext=True)
    return files.select(*[F.col(c).cast("bigint").alias(c) for c in ids], F.col("value").alias("body"))


def _poll_id_from_file(name: Column) -> Column:
    """The poll id is the file name's leading digits (``202603290410000.json``)."""
    return F.regexp_extract(name, r"(\d+)[^/]*$", 1).try_cast("bigint")


def scan_announcement_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed announcement response files (one JSON document each) to landed rows.

    The poll id comes from the file name, the element number from the position
    in the response; fields keep their source names, as in the landed table.
    A multi-line JSON document is read by one task, so parallelism comes from
    the number of files.
    """
    raw = (
        spark.read.schema(ANNOUNCEMENT_RESPONSE)
        .option("multiLine", True)
        .json(path)
        .select(F.col("_metadata.file_name").alias("file_name"), F.struct("RESPONSE").alias("r"))
    )
    rows = explode_envelope(raw, F.col("r"), "TrainAnnouncement", ["file_name"])
    fields = [F.col("e").getField(f.name).alias(f.name) for f in ANNOUNCEMENT_FIELDS.fields]
    return rows.select(_poll_id_from_file(F.col("file_name")).alias("poll_id"), "element_no", *fields)


def scan_station_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed station response files (one JSON document each) to :func:`scan_stations` rows."""
    bodies = spark.read.text(path, wholetext=True).select(
        _poll_id_from_file(F.col("_metadata.file_name")).alias("poll_id"), F.col("value").alias("body")
    )
    return scan_stations(bodies)
