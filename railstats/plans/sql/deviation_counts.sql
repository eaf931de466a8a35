-- Current announcements across the network carrying each deviation, per station, operating day,
-- code and description (DuckDB dialect, over the landed table announcement_polls).
WITH keyed AS (
    SELECT *, CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) AS adv_ts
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
elements AS (
    SELECT DISTINCT AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts,
           CAST(timezone('Europe/Stockholm', adv_ts) AS DATE) AS operating_day,
           d.Code AS code, d.Description AS description
    FROM cur, unnest(Deviation) AS u(d)
)
SELECT LocationSignature AS location_signature, operating_day, code, description,
       count(*) AS n_announcements
FROM elements
GROUP BY ALL
