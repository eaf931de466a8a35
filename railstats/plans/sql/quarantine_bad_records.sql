-- Landed announcement rows that cannot be loaded, with the first failing check
-- (DuckDB dialect, over the landed table announcement_polls).
SELECT DISTINCT poll_id, element_no,
       CASE WHEN AdvertisedTrainIdent IS NULL OR regexp_matches(AdvertisedTrainIdent, '^\s*$') THEN 'missing train'
            WHEN LocationSignature IS NULL OR regexp_matches(LocationSignature, '^\s*$') THEN 'missing station'
            WHEN ActivityType IS NULL OR regexp_matches(ActivityType, '^\s*$') THEN 'missing activity'
            WHEN AdvertisedTimeAtLocation IS NULL OR regexp_matches(AdvertisedTimeAtLocation, '^\s*$') THEN 'missing advertised time'
            WHEN NOT regexp_matches(AdvertisedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
                 OR TRY_CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) IS NULL THEN 'bad advertised time'
            WHEN ActivityType NOT IN ('Avgang', 'Ankomst') THEN 'unknown activity'
       END AS reason,
       AdvertisedTrainIdent AS advertised_train_ident,
       LocationSignature AS location_signature,
       ActivityType AS activity_type
FROM announcement_polls
WHERE reason IS NOT NULL
