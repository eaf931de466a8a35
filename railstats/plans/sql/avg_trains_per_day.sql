-- Mean daily distinct trains at Skurup, rounded half away from zero, over a relation named fact.
SELECT round(CAST(CAST(avg(n) AS VARCHAR) AS DECIMAL(38, 12)), 0)::DOUBLE + 0.0 AS avg_trains
FROM (SELECT operating_day, count(DISTINCT train_ident) AS n FROM fact WHERE station_name = 'Skurup' GROUP BY operating_day)
