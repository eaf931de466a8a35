-- Overall punctuality at Skurup over measured passages, over a relation named fact.
SELECT round(CAST(CAST(avg(delay_minutes) AS VARCHAR) AS DECIMAL(38, 12)), 1)::DOUBLE + 0.0 AS avg_delay,
       round(CAST(CAST(avg(CASE WHEN delay_minutes <= 5 THEN 1 ELSE 0 END) AS VARCHAR) AS DECIMAL(38, 12)), 3)::DOUBLE + 0.0 AS on_time_share,
       max(delay_minutes) AS worst_delay
FROM fact
WHERE station_name = 'Skurup' AND delay_minutes IS NOT NULL
