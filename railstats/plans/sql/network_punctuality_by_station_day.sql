-- Punctuality per station and operating day across the network, over a relation named fact.
SELECT location_signature, operating_day,
       count(*) AS n_passages,
       count(delay_minutes) AS n_measured,
       round(CAST(CAST(avg(delay_minutes) AS VARCHAR) AS DECIMAL(38, 12)), 1)::DOUBLE + 0.0 AS avg_delay,
       round(CAST(CAST(avg(CASE WHEN delay_minutes <= 5 THEN 1 WHEN delay_minutes IS NOT NULL THEN 0 END) AS VARCHAR) AS DECIMAL(38, 12)), 3)::DOUBLE + 0.0 AS on_time_share
FROM fact
GROUP BY ALL
