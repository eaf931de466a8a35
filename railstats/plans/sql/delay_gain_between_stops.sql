-- Delay gained since the previous passage of the same run, over a relation named fact.
SELECT train_ident, operating_day, location_signature, activity_type, advertised_time, delay_minutes,
       prev_station, prev_delay, delay_minutes - prev_delay AS delay_gain
FROM (
    SELECT *,
           lag(location_signature) OVER run AS prev_station,
           lag(delay_minutes) OVER run AS prev_delay,
           row_number() OVER run AS pos
    FROM fact
    WINDOW run AS (PARTITION BY train_ident, operating_day
                   ORDER BY advertised_time, activity_type, location_signature)
)
WHERE pos > 1
