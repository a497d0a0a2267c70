WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'
        AND coalesce(is_bi_excluded = 0, false) AND shop_id IS NOT NULL),
sm AS (
  SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, shop_id,
         coalesce(CAST(sum(gmv_usd) AS DOUBLE), 0) AS g
  FROM ohw GROUP BY 1, 2, 3),
rk AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY g DESC, shop_id) AS r FROM sm),
agg AS (
  SELECT year, month, count(*) AS shops, sum(g) AS gmv, sum(g * g) AS sq, sum(g) FILTER (WHERE r <= 10) AS top
  FROM rk GROUP BY 1, 2)
SELECT year, month, shops, gmv, sq / nullif(gmv * gmv, 0) AS hhi,
       1.0 / nullif(sq / nullif(gmv * gmv, 0), 0) AS equivalent_shops,
       top / nullif(gmv, 0) AS top_shops_gmv_share
FROM agg
