WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
ep AS (
  SELECT promotionid, fsv_type, promotion_name, ingestion_timestamp,
         CASE WHEN regexp_full_match(promotionid, '[0-9]+') THEN TRY_CAST(promotionid AS BIGINT) END AS promotion_key
  FROM fsv_promotions
  WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM fsv_promotions)
    AND contains(fsv_type, 'FSS'))
SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, fsv_promotion_id, count(DISTINCT order_id) AS orders,
       CAST(sum(CASE WHEN is_bi_excluded = 0 THEN gmv_usd ELSE 0 END) AS DOUBLE) AS gmv,
       fsv_promotion_id IN (SELECT promotion_key FROM ep WHERE promotion_key IS NOT NULL) AS eligible
FROM ohw WHERE fsv_promotion_id IS NOT NULL GROUP BY 1, 2, 3
