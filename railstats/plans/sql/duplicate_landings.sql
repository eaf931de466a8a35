-- Polls whose rows were landed more than once (DuckDB, over announcement_polls).
SELECT poll_id, count(*) AS n_rows, count(DISTINCT element_no) AS n_elements,
       count(*) - count(DISTINCT element_no) AS n_duplicates
FROM announcement_polls
GROUP BY poll_id
HAVING count(*) > count(DISTINCT element_no)
