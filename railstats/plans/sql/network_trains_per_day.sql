-- Distinct trains per station and operating day, in total and per direction, over a relation named fact.
SELECT location_signature, operating_day,
       count(DISTINCT train_ident) AS n_trains,
       count(DISTINCT CASE WHEN direction = 'Mot Ystad/Simrishamn' THEN train_ident END) AS mot_ystad,
       count(DISTINCT CASE WHEN direction = 'Mot Malmö/Helsingborg' THEN train_ident END) AS mot_malmo
FROM fact
GROUP BY ALL
