WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
h AS (SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(substr(create_datetime, 12, 2) AS INTEGER) AS hour, count(*) AS orders, CAST(sum(CASE WHEN is_bi_excluded = 0 THEN gmv_usd ELSE 0 END) AS DOUBLE) AS gmv FROM ohw GROUP BY 1, 2)
SELECT year, hour, orders, gmv, orders / sum(orders) OVER (PARTITION BY year) AS order_share FROM h
