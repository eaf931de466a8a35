-- Not-null assertions over relations named fact, dim and summary (passage fact, train dimension,
-- daily summary): rows where each asserted column is NULL.
SELECT 'fct_train_passages' AS table_name, 'train_ident' AS column_name, count(*) - count(train_ident) AS n_violations FROM fact
UNION ALL SELECT 'fct_train_passages', 'location_signature', count(*) - count(location_signature) FROM fact
UNION ALL SELECT 'fct_train_passages', 'advertised_time', count(*) - count(advertised_time) FROM fact
UNION ALL SELECT 'dim_trains', 'train_ident', count(*) - count(train_ident) FROM dim
UNION ALL SELECT 'dim_trains', 'train_type', count(*) - count(train_type) FROM dim
UNION ALL SELECT 'agg_passages_daily', 'operating_day', count(*) - count(operating_day) FROM summary
