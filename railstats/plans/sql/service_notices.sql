-- Distinct free-text notices of keyed announcement rows at all stations, with the announcements
-- they reached and the polls they were seen in (DuckDB dialect, over announcement_polls).
WITH keyed AS (
    SELECT *, CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) AS adv_ts
    FROM announcement_polls
    WHERE AdvertisedTrainIdent IS NOT NULL AND NOT regexp_matches(AdvertisedTrainIdent, '^\s*$')
      AND LocationSignature IS NOT NULL AND NOT regexp_matches(LocationSignature, '^\s*$')
      AND ActivityType IN ('Avgang', 'Ankomst')
      AND regexp_matches(AdvertisedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
),
notices AS (
    SELECT AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts, poll_id, o.Description AS description
    FROM keyed, unnest(OtherInformation) AS u(o)
    WHERE o.Description IS NOT NULL
)
SELECT description,
       count(DISTINCT (AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts)) AS n_keys,
       min(poll_id) AS first_poll_id,
       max(poll_id) AS last_poll_id,
       CAST(length(description) AS BIGINT) AS n_chars
FROM notices
GROUP BY description
