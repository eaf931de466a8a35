-- Estimate error against the final actual time, by minutes from the poll's request to the actual
-- (DuckDB dialect, over the landed tables announcement_polls and poll_log).
WITH keyed AS (
    SELECT *, CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) AS adv_ts
    FROM announcement_polls
    WHERE AdvertisedTrainIdent IS NOT NULL AND NOT regexp_matches(AdvertisedTrainIdent, '^\s*$')
      AND LocationSignature IS NOT NULL AND NOT regexp_matches(LocationSignature, '^\s*$')
      AND ActivityType IN ('Avgang', 'Ankomst')
      AND regexp_matches(AdvertisedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
),
rows_once AS (
    SELECT DISTINCT AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts, poll_id, element_no,
           CASE WHEN regexp_matches(EstimatedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
                THEN TRY_CAST(EstimatedTimeAtLocation AS TIMESTAMPTZ) END AS estimated,
           CASE WHEN regexp_matches(TimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
                THEN TRY_CAST(TimeAtLocation AS TIMESTAMPTZ) END AS actual
    FROM keyed
),
finals AS (
    SELECT AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts,
           arg_max_null(actual, (poll_id, element_no)) AS final_actual
    FROM rows_once
    GROUP BY ALL
),
measured AS (
    SELECT floor(epoch(f.final_actual) / 60) - floor(epoch(p.requested_at) / 60) AS lead,
           floor(epoch(r.estimated) / 60) - floor(epoch(f.final_actual) / 60) AS err
    FROM rows_once r
    JOIN finals f USING (AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts)
    JOIN poll_log p ON p.poll_id = r.poll_id
    WHERE r.estimated IS NOT NULL AND f.final_actual IS NOT NULL
)
SELECT CASE WHEN lead < 0 THEN 'after' WHEN lead < 15 THEN '0-15' WHEN lead < 30 THEN '15-30'
            WHEN lead < 60 THEN '30-60' WHEN lead < 120 THEN '60-120' ELSE '120+' END AS lead_bucket,
       count(*) AS n,
       avg(err) AS mean_error,
       avg(abs(err)) AS mean_abs_error
FROM measured
GROUP BY ALL
