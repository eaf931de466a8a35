-- Accepted-value violations on the fact (NULL passes), over a relation named fact.
SELECT 'location_signature' AS column_name,
       count(*) FILTER (WHERE location_signature NOT IN ('Sea', 'Srp', 'Lmm')) AS n_violations FROM fact
UNION ALL
SELECT 'activity_type', count(*) FILTER (WHERE activity_type NOT IN ('Avgang', 'Ankomst')) FROM fact
UNION ALL
SELECT 'direction', count(*) FILTER (WHERE direction NOT IN ('Mot Ystad/Simrishamn', 'Mot Malmö/Helsingborg')) FROM fact
