-- Passage facts for every station, written independently of the Spark plan
-- (DuckDB dialect, over the landed tables announcement_polls and station_responses).
WITH keyed AS (
    SELECT *,
           CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) AS adv_ts
    FROM announcement_polls
    WHERE AdvertisedTrainIdent IS NOT NULL AND NOT regexp_matches(AdvertisedTrainIdent, '^\s*$')
      AND LocationSignature IS NOT NULL AND NOT regexp_matches(LocationSignature, '^\s*$')
      AND ActivityType IN ('Avgang', 'Ankomst')
      AND regexp_matches(AdvertisedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
),
cur AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts
        ORDER BY poll_id DESC, element_no DESC) = 1
),
staged AS (
    SELECT AdvertisedTrainIdent AS train_ident,
           LocationSignature AS location_signature,
           ActivityType AS activity_type,
           Operator AS operator,
           TrainOwner AS train_owner,
           ProductInformation[1].Description AS product_name,
           TypeOfTraffic[1].Description AS traffic_type,
           FromLocation[1].LocationName AS from_signature,
           ToLocation[1].LocationName AS to_signature,
           adv_ts AS advertised_time,
           CAST(EstimatedTimeAtLocation AS TIMESTAMPTZ) AS estimated_time,
           CAST(TimeAtLocation AS TIMESTAMPTZ) AS actual_time,
           TrackAtLocation AS track,
           Canceled AS canceled,
           CAST(timezone('Europe/Stockholm', adv_ts) AS DATE) AS operating_day
    FROM cur
),
dim AS (
    SELECT train_ident, operating_day,
           min(operator) AS operator, min(product_name) AS product_name, min(traffic_type) AS traffic_type
    FROM staged
    WHERE product_name IS NOT NULL OR operator IS NOT NULL
    GROUP BY ALL
),
dim_typed AS (
    SELECT *,
           CASE WHEN lower(product_name) LIKE '%pågatåg%' THEN 'Pågatåg'
                WHEN lower(product_name) LIKE '%öresund%' THEN 'Öresundståg'
                WHEN lower(traffic_type) LIKE '%gods%' OR lower(operator) LIKE '%cargo%' THEN 'Godståg'
                WHEN product_name IS NOT NULL THEN product_name
                ELSE 'Övrigt' END AS train_type
    FROM dim
),
station_elems AS (
    SELECT poll_id,
           unnest(from_json(json_extract(body, '$.RESPONSE.RESULT[0].TrainStation'),
                 '[{"LocationSignature":"VARCHAR","AdvertisedLocationName":"VARCHAR","CountyNo":"BIGINT[]","Advertised":"BOOLEAN","Deleted":"BOOLEAN"}]')) AS e,
           generate_subscripts(from_json(json_extract(body, '$.RESPONSE.RESULT[0].TrainStation'), '["JSON"]'), 1) - 1 AS element_no
    FROM station_responses
),
stations AS (
    SELECT e.LocationSignature AS location_signature, e.AdvertisedLocationName AS station_name, e.Deleted AS deleted
    FROM station_elems
    WHERE list_contains(e.CountyNo, 12)
    QUALIFY row_number() OVER (PARTITION BY e.LocationSignature ORDER BY poll_id DESC, element_no DESC) = 1
),
live AS (SELECT location_signature, station_name FROM stations WHERE deleted = false)
SELECT s.train_ident, s.operating_day, s.location_signature, st.station_name, s.activity_type,
       d.train_type, d.operator, d.product_name,
       s.from_signature, fs.station_name AS from_name, s.to_signature, ts.station_name AS to_name,
       CASE WHEN s.to_signature IN ('Y', 'Si') THEN 'Mot Ystad/Simrishamn'
            WHEN s.to_signature IN ('Hb', 'Kg') THEN 'Mot Malmö/Helsingborg' END AS direction,
       timezone('UTC', s.advertised_time) AS advertised_time,
       timezone('UTC', s.estimated_time) AS estimated_time,
       timezone('UTC', s.actual_time) AS actual_time,
       timezone('UTC', coalesce(s.actual_time, s.estimated_time)) AS effective_time,
       CAST(floor(epoch(coalesce(s.actual_time, s.estimated_time)) / 60) - floor(epoch(s.advertised_time) / 60) AS BIGINT) AS delay_minutes,
       s.track, s.canceled
FROM staged s
LEFT JOIN dim_typed d ON d.train_ident = s.train_ident AND d.operating_day = s.operating_day
LEFT JOIN live st ON st.location_signature = s.location_signature
LEFT JOIN live fs ON fs.location_signature = s.from_signature
LEFT JOIN live ts ON ts.location_signature = s.to_signature
