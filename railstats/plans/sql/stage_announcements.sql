-- Staged announcements: the current row of each key at the watched stations, flattened to element 0
-- of the product, traffic, origin and destination arrays (DuckDB dialect, over announcement_polls).
WITH keyed AS (
    SELECT *, CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) AS adv_ts
    FROM announcement_polls
    WHERE AdvertisedTrainIdent IS NOT NULL AND NOT regexp_matches(AdvertisedTrainIdent, '^\s*$')
      AND LocationSignature IS NOT NULL AND NOT regexp_matches(LocationSignature, '^\s*$')
      AND ActivityType IN ('Avgang', 'Ankomst')
      AND LocationSignature IN ('Sea', 'Srp', 'Lmm')
      AND regexp_matches(AdvertisedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
),
cur AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts
        ORDER BY poll_id DESC, element_no DESC) = 1
)
SELECT AdvertisedTrainIdent AS train_ident,
       LocationSignature AS location_signature,
       ActivityType AS activity_type,
       Advertised AS is_advertised,
       Operator AS operator,
       TrainOwner AS train_owner,
       ProductInformation[1].Description AS product_name,
       TypeOfTraffic[1].Description AS traffic_type,
       FromLocation[1].LocationName AS from_signature,
       ToLocation[1].LocationName AS to_signature,
       timezone('UTC', adv_ts) AS advertised_time,
       timezone('UTC', CASE WHEN regexp_matches(EstimatedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
                            THEN TRY_CAST(EstimatedTimeAtLocation AS TIMESTAMPTZ) END) AS estimated_time,
       timezone('UTC', CASE WHEN regexp_matches(TimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
                            THEN TRY_CAST(TimeAtLocation AS TIMESTAMPTZ) END) AS actual_time,
       TrackAtLocation AS track,
       Canceled AS canceled
FROM cur
