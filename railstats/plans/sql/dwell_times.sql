-- Planned and actual dwell of stops with exactly one arrival and one departure, over a relation named fact.
SELECT train_ident, operating_day, location_signature,
       max(CASE WHEN activity_type = 'Ankomst' THEN advertised_time END) AS arrival_time,
       max(CASE WHEN activity_type = 'Avgang' THEN advertised_time END) AS departure_time,
       CAST(floor(epoch(max(CASE WHEN activity_type = 'Avgang' THEN advertised_time END)) / 60)
          - floor(epoch(max(CASE WHEN activity_type = 'Ankomst' THEN advertised_time END)) / 60) AS BIGINT) AS planned_dwell,
       CAST(floor(epoch(max(CASE WHEN activity_type = 'Avgang' THEN actual_time END)) / 60)
          - floor(epoch(max(CASE WHEN activity_type = 'Ankomst' THEN actual_time END)) / 60) AS BIGINT) AS actual_dwell
FROM fact
GROUP BY train_ident, operating_day, location_signature
HAVING count(CASE WHEN activity_type = 'Ankomst' THEN 1 END) = 1
   AND count(CASE WHEN activity_type = 'Avgang' THEN 1 END) = 1
