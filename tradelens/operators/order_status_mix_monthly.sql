WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
mix AS (
  SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month,
         coalesce(order_be_status, 'unknown') AS order_status, count(*) AS orders, sum(gmv_usd) AS gmv
  FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND is_bi_excluded = 0
  GROUP BY 1, 2, 3)
SELECT year, month, order_status, orders, CAST(gmv AS DOUBLE) AS gmv,
       CAST(orders AS DOUBLE) / nullif(CAST(sum(orders) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS order_share,
       CAST(gmv AS DOUBLE) / nullif(CAST(sum(gmv) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS gmv_share
FROM mix
