-- Measured passages and on-time share by train type and operator, with subtotals and a total,
-- over a relation named fact.
SELECT 0 AS level, train_type, operator, count(*) AS n_measured,
       count(CASE WHEN delay_minutes <= 5 THEN 1 END) / count(*) AS on_time_share
FROM fact WHERE delay_minutes IS NOT NULL GROUP BY train_type, operator
UNION ALL
SELECT 1, train_type, NULL, count(*), count(CASE WHEN delay_minutes <= 5 THEN 1 END) / count(*)
FROM fact WHERE delay_minutes IS NOT NULL GROUP BY train_type
UNION ALL
SELECT 2, NULL, NULL, count(*), count(CASE WHEN delay_minutes <= 5 THEN 1 END) / count(*)
FROM fact WHERE delay_minutes IS NOT NULL
HAVING count(*) > 0
