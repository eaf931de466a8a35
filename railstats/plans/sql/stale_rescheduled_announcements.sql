-- Keys whose winning row is withdrawn, or that a later successful default poll covering their
-- advertised instant no longer sent (DuckDB dialect, over announcement_polls and poll_log).
WITH keyed AS (
    SELECT *, CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) AS adv_ts
    FROM announcement_polls
    WHERE AdvertisedTrainIdent IS NOT NULL AND NOT regexp_matches(AdvertisedTrainIdent, '^\s*$')
      AND LocationSignature IS NOT NULL AND NOT regexp_matches(LocationSignature, '^\s*$')
      AND ActivityType IN ('Avgang', 'Ankomst')
      AND regexp_matches(AdvertisedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
),
keys AS (
    SELECT AdvertisedTrainIdent AS advertised_train_ident,
           LocationSignature AS location_signature,
           ActivityType AS activity_type,
           adv_ts,
           max(poll_id) AS last_poll_id,
           arg_max_null(Deleted, (poll_id, element_no)) AS deleted
    FROM keyed
    GROUP BY ALL
),
covering AS (
    SELECT poll_id, CAST(window_from AS TIMESTAMPTZ) AS w_from, CAST(window_to AS TIMESTAMPTZ) AS w_to
    FROM poll_log
    WHERE resource = 'announcements' AND mode = 'default' AND http_status = 200
      AND regexp_matches(window_from, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$') AND regexp_matches(window_to, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
)
SELECT advertised_train_ident, location_signature, activity_type,
       timezone('UTC', adv_ts) AS advertised_time_at_location, last_poll_id,
       CASE WHEN deleted THEN 'deleted' ELSE 'vanished' END AS reason
FROM keys k
WHERE deleted
   OR EXISTS (SELECT 1 FROM covering c
              WHERE c.poll_id > k.last_poll_id AND k.adv_ts >= c.w_from AND k.adv_ts < c.w_to)
