-- Versions of each station across station polls, all counties: a new version starts at the first
-- poll and wherever name, flags or geometry change (DuckDB dialect, over station_responses).
WITH elems AS (
    SELECT poll_id,
           unnest(from_json(json_extract(body, '$.RESPONSE.RESULT[0].TrainStation'),
                 '[{"LocationSignature":"VARCHAR","AdvertisedLocationName":"VARCHAR","Advertised":"BOOLEAN","Deleted":"BOOLEAN","Geometry":{"WGS84":"VARCHAR"}}]')) AS e,
           generate_subscripts(from_json(json_extract(body, '$.RESPONSE.RESULT[0].TrainStation'), '["JSON"]'), 1) - 1 AS element_no
    FROM station_responses
),
per_poll AS (
    SELECT poll_id, e.LocationSignature AS location_signature, e.AdvertisedLocationName AS advertised_location_name,
           e.Advertised AS advertised, e.Deleted AS deleted, e.Geometry.WGS84 AS geometry__wgs84
    FROM elems
    QUALIFY row_number() OVER (PARTITION BY e.LocationSignature, poll_id ORDER BY element_no DESC) = 1
),
marked AS (
    SELECT *,
           lag(poll_id) OVER w IS NULL
           OR advertised_location_name IS DISTINCT FROM lag(advertised_location_name) OVER w
           OR advertised IS DISTINCT FROM lag(advertised) OVER w
           OR deleted IS DISTINCT FROM lag(deleted) OVER w
           OR geometry__wgs84 IS DISTINCT FROM lag(geometry__wgs84) OVER w AS is_new
    FROM per_poll
    WINDOW w AS (PARTITION BY location_signature ORDER BY poll_id)
)
SELECT location_signature,
       poll_id AS valid_from_poll,
       lead(poll_id) OVER (PARTITION BY location_signature ORDER BY poll_id) AS valid_to_poll,
       advertised_location_name, advertised, deleted, geometry__wgs84
FROM marked
WHERE is_new
