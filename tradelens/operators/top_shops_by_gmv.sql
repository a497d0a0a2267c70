WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
m AS (SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, shop_id, sum(gmv_usd) AS gmv FROM ohw WHERE is_bi_excluded = 0 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY gmv DESC, shop_id ASC) AS rank FROM m)
SELECT year, month, CAST(rank AS INTEGER) AS rank, shop_id, CAST(gmv AS DOUBLE) AS gmv FROM r WHERE rank <= 10
