-- One row per train run and operating day, over a relation named fact. Rows of a run are
-- ordered by advertised time, arrival before departure, then station.
SELECT train_ident, operating_day,
       max(CASE WHEN pos_first = 1 THEN location_signature END) AS first_station,
       max(CASE WHEN pos_last = 1 THEN location_signature END) AS last_station,
       count(DISTINCT location_signature) AS n_stops,
       max(CASE WHEN pos_first = 1 THEN advertised_time END) AS first_time,
       max(CASE WHEN pos_last = 1 THEN advertised_time END) AS last_time,
       max(CASE WHEN pos_last = 1 THEN delay_minutes END) AS final_delay,
       max(delay_minutes) AS max_delay,
       coalesce(bool_or(canceled), false) AS any_cancelled
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY train_ident, operating_day
                              ORDER BY advertised_time, activity_type, location_signature) AS pos_first,
           row_number() OVER (PARTITION BY train_ident, operating_day
                              ORDER BY advertised_time DESC, activity_type DESC, location_signature DESC) AS pos_last
    FROM fact
)
GROUP BY train_ident, operating_day
