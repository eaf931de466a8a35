-- Seven-day rolling on-time share per station and operating day, over a relation named fact.
SELECT d.location_signature, d.operating_day,
       count(m.delay_minutes) AS n_measured_7d,
       CASE WHEN count(m.delay_minutes) > 0
            THEN count(CASE WHEN m.delay_minutes <= 5 THEN 1 END) / count(m.delay_minutes) END AS on_time_share_7d
FROM (SELECT DISTINCT location_signature, operating_day FROM fact) d
LEFT JOIN (SELECT location_signature, operating_day, delay_minutes FROM fact WHERE delay_minutes IS NOT NULL) m
  ON m.location_signature = d.location_signature
 AND m.operating_day BETWEEN d.operating_day - INTERVAL 6 DAY AND d.operating_day
GROUP BY d.location_signature, d.operating_day
