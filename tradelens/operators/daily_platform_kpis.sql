WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21')
SELECT grass_date,
       count(DISTINCT CASE WHEN is_bi_excluded = 0 THEN order_id END) AS orders,
       CAST(sum(CASE WHEN is_bi_excluded = 0 THEN gmv_usd ELSE 0 END) AS DOUBLE) AS gmv,
       count(DISTINCT shop_id) AS sellers, count(DISTINCT buyer_id) AS buyers
FROM ohw GROUP BY 1
