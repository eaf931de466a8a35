-- The ten least punctual stations with at least 100 measured passages, over a relation named fact.
SELECT rank, location_signature, n_measured, on_time_share
FROM (
    SELECT row_number() OVER (ORDER BY on_time_share, location_signature) AS rank, *
    FROM (
        SELECT location_signature,
               count(delay_minutes) AS n_measured,
               count(CASE WHEN delay_minutes <= 5 THEN 1 END) / count(delay_minutes) AS on_time_share
        FROM fact
        WHERE delay_minutes IS NOT NULL
        GROUP BY location_signature
        HAVING count(delay_minutes) >= 100
    )
)
WHERE rank <= 10
