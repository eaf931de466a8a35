-- Share of trains with a cancelled passage per operator and operating day, over a relation named fact.
SELECT operator, operating_day,
       count(DISTINCT train_ident) AS n_trains,
       count(DISTINCT CASE WHEN canceled THEN train_ident END) AS n_cancelled_trains,
       count(DISTINCT CASE WHEN canceled THEN train_ident END) / count(DISTINCT train_ident) AS cancelled_share
FROM fact
GROUP BY ALL
