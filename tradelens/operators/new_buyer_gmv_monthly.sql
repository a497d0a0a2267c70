WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND buyer_id IS NOT NULL),
bm AS (
  SELECT buyer_id, year(grass_date) * 12 + month(grass_date) - 1 AS m,
         count(*) FILTER (WHERE coalesce(is_bi_excluded = 0, false)) AS orders,
         sum(CASE WHEN coalesce(is_bi_excluded = 0, false) THEN gmv_usd ELSE 0 END) AS gmv
  FROM ohw GROUP BY 1, 2),
fm AS (SELECT buyer_id, min(m) AS first_m FROM bm GROUP BY 1),
pm AS (
  SELECT bm.m,
         count(*) FILTER (WHERE bm.m = fm.first_m) AS new_buyers,
         count(*) FILTER (WHERE bm.m <> fm.first_m) AS returning_buyers,
         CAST(coalesce(sum(bm.orders) FILTER (WHERE bm.m = fm.first_m), 0) AS BIGINT) AS new_buyer_orders,
         CAST(coalesce(sum(bm.orders) FILTER (WHERE bm.m <> fm.first_m), 0) AS BIGINT) AS returning_buyer_orders,
         CAST(coalesce(sum(bm.gmv) FILTER (WHERE bm.m = fm.first_m), 0) AS DOUBLE) AS new_buyer_gmv,
         CAST(coalesce(sum(bm.gmv) FILTER (WHERE bm.m <> fm.first_m), 0) AS DOUBLE) AS returning_buyer_gmv
  FROM bm JOIN fm USING (buyer_id) GROUP BY 1)
SELECT CAST(floor(m / 12) AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
       new_buyers, returning_buyers, new_buyer_orders, returning_buyer_orders, new_buyer_gmv, returning_buyer_gmv,
       new_buyer_gmv / nullif(new_buyer_gmv + returning_buyer_gmv, 0) AS new_buyer_gmv_share
FROM pm
