-- Announcements at any station whose track changed between the first poll giving a track and
-- the current row (DuckDB dialect, over the landed table announcement_polls).
WITH keyed AS (
    SELECT *, CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) AS adv_ts
    FROM announcement_polls
    WHERE AdvertisedTrainIdent IS NOT NULL AND NOT regexp_matches(AdvertisedTrainIdent, '^\s*$')
      AND LocationSignature IS NOT NULL AND NOT regexp_matches(LocationSignature, '^\s*$')
      AND ActivityType IN ('Avgang', 'Ankomst')
      AND regexp_matches(AdvertisedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
),
per_key AS (
    SELECT AdvertisedTrainIdent AS advertised_train_ident,
           LocationSignature AS location_signature,
           ActivityType AS activity_type,
           timezone('UTC', adv_ts) AS advertised_time_at_location,
           arg_min(TrackAtLocation, (poll_id, element_no)) FILTER (WHERE TrackAtLocation IS NOT NULL) AS first_track,
           arg_max_null(TrackAtLocation, (poll_id, element_no)) AS final_track,
           count(DISTINCT TrackAtLocation) AS n_tracks
    FROM keyed
    GROUP BY ALL
)
SELECT * FROM per_key
WHERE first_track IS NOT NULL AND final_track IS NOT NULL AND first_track <> final_track
