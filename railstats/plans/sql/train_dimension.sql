-- One row per train and operating day with rich staged rows at the watched stations: the smallest
-- operator, owner, product and traffic type, and the derived train type
-- (DuckDB dialect, over the landed table announcement_polls).
WITH keyed AS (
    SELECT *, CAST(AdvertisedTimeAtLocation AS TIMESTAMPTZ) AS adv_ts
    FROM announcement_polls
    WHERE AdvertisedTrainIdent IS NOT NULL AND NOT regexp_matches(AdvertisedTrainIdent, '^\s*$')
      AND LocationSignature IS NOT NULL AND NOT regexp_matches(LocationSignature, '^\s*$')
      AND ActivityType IN ('Avgang', 'Ankomst')
      AND LocationSignature IN ('Sea', 'Srp', 'Lmm')
      AND regexp_matches(AdvertisedTimeAtLocation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
),
cur AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY AdvertisedTrainIdent, LocationSignature, ActivityType, adv_ts
        ORDER BY poll_id DESC, element_no DESC) = 1
),
dim AS (
    SELECT AdvertisedTrainIdent AS train_ident,
           CAST(timezone('Europe/Stockholm', adv_ts) AS DATE) AS operating_day,
           min(Operator) AS operator,
           min(TrainOwner) AS train_owner,
           min(ProductInformation[1].Description) AS product_name,
           min(TypeOfTraffic[1].Description) AS traffic_type
    FROM cur
    WHERE ProductInformation[1].Description IS NOT NULL OR Operator IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN lower(product_name) LIKE '%pågatåg%' THEN 'Pågatåg'
            WHEN lower(product_name) LIKE '%öresund%' THEN 'Öresundståg'
            WHEN lower(traffic_type) LIKE '%gods%' OR lower(operator) LIKE '%cargo%' THEN 'Godståg'
            WHEN product_name IS NOT NULL THEN product_name
            ELSE 'Övrigt' END AS train_type
FROM dim
