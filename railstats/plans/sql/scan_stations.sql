-- One row per station element of every landed station response body, all counties
-- (DuckDB dialect, over the landed table station_responses).
SELECT poll_id, element_no,
       e.LocationSignature AS location_signature,
       e.AdvertisedLocationName AS advertised_location_name,
       e.AdvertisedShortLocationName AS advertised_short_location_name,
       e.CountyNo AS county_no,
       e.Advertised AS advertised,
       e.Deleted AS deleted,
       timezone('UTC', CASE WHEN regexp_matches(e.ModifiedTime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
                            THEN TRY_CAST(e.ModifiedTime AS TIMESTAMPTZ) END) AS modified_time,
       e.Geometry.WGS84 AS geometry__wgs84,
       e.Geometry.SWEREF99TM AS geometry__sweref99tm
FROM (
    SELECT poll_id,
           unnest(from_json(json_extract(body, '$.RESPONSE.RESULT[0].TrainStation'),
                 '[{"LocationSignature":"VARCHAR","AdvertisedLocationName":"VARCHAR","AdvertisedShortLocationName":"VARCHAR","CountyNo":"BIGINT[]","Advertised":"BOOLEAN","Deleted":"BOOLEAN","ModifiedTime":"VARCHAR","Geometry":{"WGS84":"VARCHAR","SWEREF99TM":"VARCHAR"}}]')) AS e,
           generate_subscripts(from_json(json_extract(body, '$.RESPONSE.RESULT[0].TrainStation'), '["JSON"]'), 1) - 1 AS element_no
    FROM station_responses
)
