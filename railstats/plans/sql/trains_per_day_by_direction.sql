-- Daily distinct trains per direction at Skurup in long form, over a relation named fact.
SELECT operating_day, d.direction, CASE WHEN d.direction = 'Mot Ystad/Simrishamn' THEN y ELSE m END AS n_trains
FROM (
    SELECT operating_day,
           count(DISTINCT CASE WHEN direction = 'Mot Ystad/Simrishamn' THEN train_ident END) AS y,
           count(DISTINCT CASE WHEN direction = 'Mot Malmö/Helsingborg' THEN train_ident END) AS m
    FROM fact WHERE station_name = 'Skurup' GROUP BY operating_day
) daily
CROSS JOIN (VALUES ('Mot Ystad/Simrishamn'), ('Mot Malmö/Helsingborg')) AS d(direction)
