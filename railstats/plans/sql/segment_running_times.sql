-- Planned and actual running minutes per station pair, over a relation named fact: a trip is a
-- departure followed directly in its run by an arrival at another station.
SELECT location_signature AS from_station, n_sig AS to_station,
       count(*) AS n_trips,
       count(actual) AS n_measured,
       avg(planned) AS avg_planned,
       avg(actual) AS avg_actual
FROM (
    SELECT *,
           CAST(floor(epoch(n_adv) / 60) - floor(epoch(advertised_time) / 60) AS BIGINT) AS planned,
           CAST(floor(epoch(n_act_time) / 60) - floor(epoch(actual_time) / 60) AS BIGINT) AS actual
    FROM (
        SELECT *,
               lead(activity_type) OVER run AS n_activity,
               lead(location_signature) OVER run AS n_sig,
               lead(advertised_time) OVER run AS n_adv,
               lead(actual_time) OVER run AS n_act_time
        FROM fact
        WINDOW run AS (PARTITION BY train_ident, operating_day
                       ORDER BY advertised_time, activity_type, location_signature)
    )
    WHERE activity_type = 'Avgang' AND n_activity = 'Ankomst' AND n_sig <> location_signature
)
GROUP BY ALL
