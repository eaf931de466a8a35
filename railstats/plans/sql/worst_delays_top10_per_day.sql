-- The ten most delayed passages of each operating day, over a relation named fact.
SELECT operating_day, rank, train_ident, location_signature, activity_type, advertised_time, delay_minutes
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY operating_day
        ORDER BY delay_minutes DESC, train_ident, location_signature, activity_type, advertised_time) AS rank
    FROM fact
    WHERE delay_minutes IS NOT NULL
)
WHERE rank <= 10
