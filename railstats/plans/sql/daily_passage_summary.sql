-- The daily summary by day, station, direction and train type, over a relation named fact.
SELECT operating_day, location_signature, station_name, direction, train_type,
       count(DISTINCT train_ident) AS n_trains,
       count(*) AS n_passages,
       count(DISTINCT CASE WHEN canceled THEN train_ident END) AS n_cancelled,
       round(CAST(CAST(avg(delay_minutes) AS VARCHAR) AS DECIMAL(38, 12)), 1)::DOUBLE + 0.0 AS avg_delay_min,
       round(CAST(CAST(avg(CASE WHEN delay_minutes <= 5 THEN 1 WHEN delay_minutes IS NOT NULL THEN 0 END) AS VARCHAR) AS DECIMAL(38, 12)), 3)::DOUBLE + 0.0 AS pct_on_time
FROM fact
GROUP BY ALL
