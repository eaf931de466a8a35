-- Distinct operating days of the fact, newest first, over a relation named fact.
SELECT DISTINCT operating_day FROM fact ORDER BY operating_day DESC
