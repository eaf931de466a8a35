-- The raw stations of county 12: per signature the element of the newest poll, later position
-- within a body winning (DuckDB dialect, over the landed table station_responses).
    SELECT e.LocationSignature AS location_signature,
           e.AdvertisedLocationName AS advertised_location_name,
           e.Geometry.WGS84 AS geometry__wgs84,
           e.Advertised AS advertised,
           e.Deleted AS deleted,
           poll_id, element_no
    FROM (
    SELECT poll_id,
           unnest(from_json(json_extract(body, '$.RESPONSE.RESULT[0].TrainStation'),
                 '[{"LocationSignature":"VARCHAR","AdvertisedLocationName":"VARCHAR","CountyNo":"BIGINT[]","Advertised":"BOOLEAN","Deleted":"BOOLEAN","Geometry":{"WGS84":"VARCHAR"}}]')) AS e,
           generate_subscripts(from_json(json_extract(body, '$.RESPONSE.RESULT[0].TrainStation'), '["JSON"]'), 1) - 1 AS element_no
    FROM station_responses
    )
    WHERE list_contains(e.CountyNo, 12)
    QUALIFY row_number() OVER (PARTITION BY e.LocationSignature ORDER BY poll_id DESC, element_no DESC) = 1
