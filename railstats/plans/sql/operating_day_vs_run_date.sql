-- Train runs (train, Stockholm date of the scheduled departure) whose current announcements fall on
-- more than one operating day (DuckDB dialect, over the landed table announcement_polls).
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
dated AS (
    SELECT AdvertisedTrainIdent AS advertised_train_ident,
           CAST(timezone('Europe/Stockholm',
                CASE WHEN regexp_matches(ScheduledDepartureDateTime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
                     THEN TRY_CAST(ScheduledDepartureDateTime AS TIMESTAMPTZ) END) AS DATE) AS run_date,
           CAST(timezone('Europe/Stockholm', adv_ts) AS DATE) AS operating_day
    FROM cur
)
SELECT advertised_train_ident, run_date,
       count(*) AS n_rows,
       min(operating_day) AS first_operating_day,
       max(operating_day) AS last_operating_day,
       count(CASE WHEN operating_day > run_date THEN 1 END) AS n_rows_after_run_date
FROM dated
WHERE run_date IS NOT NULL
GROUP BY advertised_train_ident, run_date
HAVING min(operating_day) <> max(operating_day)
