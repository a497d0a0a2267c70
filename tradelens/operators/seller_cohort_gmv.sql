WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND shop_id IS NOT NULL),
sm AS (
  SELECT shop_id, year(grass_date) * 12 + month(grass_date) - 1 AS m,
         count(*) FILTER (WHERE coalesce(is_bi_excluded = 0, false)) AS orders,
         sum(CASE WHEN coalesce(is_bi_excluded = 0, false) THEN gmv_usd ELSE 0 END) AS gmv
  FROM ohw GROUP BY 1, 2),
fc AS (SELECT shop_id, min(m) AS cohort FROM sm GROUP BY 1),
cells AS (
  SELECT fc.cohort, sm.m - fc.cohort AS months_since, count(*) AS active_sellers,
         CAST(sum(sm.orders) AS BIGINT) AS orders, CAST(sum(sm.gmv) AS DOUBLE) AS gmv
  FROM sm JOIN fc USING (shop_id) GROUP BY 1, 2),
sized AS (
  SELECT *, sum(CASE WHEN months_since = 0 THEN active_sellers END) OVER (PARTITION BY cohort) AS cohort_size
  FROM cells)
SELECT CAST(floor(cohort / 12) AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, active_sellers, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_sellers AS DOUBLE) / cohort_size AS active_share, orders, gmv,
       gmv / nullif(CAST(active_sellers AS DOUBLE), 0) AS gmv_per_active_seller
FROM sized
