-- The newest operating day of the fact, over a relation named fact.
SELECT max(operating_day) AS operating_day FROM fact HAVING max(operating_day) IS NOT NULL
