WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
cbd AS (SELECT DISTINCT shop_id, grass_date FROM shop_days WHERE is_cb_shop = 1)
SELECT CAST(year(o.grass_date) AS INTEGER) AS year, CAST(month(o.grass_date) AS INTEGER) AS month, CAST(sum(o.gmv_usd) AS DOUBLE) AS gmv_total,
       CAST(sum(CASE WHEN c.shop_id IS NOT NULL THEN o.gmv_usd ELSE 0 END) AS DOUBLE) AS gmv_cb,
       CAST(sum(CASE WHEN c.shop_id IS NOT NULL THEN o.gmv_usd ELSE 0 END) AS DOUBLE) / nullif(CAST(sum(o.gmv_usd) AS DOUBLE), 0) AS cb_share
FROM ohw o LEFT JOIN cbd c ON c.shop_id = o.shop_id AND c.grass_date = o.grass_date
WHERE o.is_bi_excluded = 0 GROUP BY 1, 2
