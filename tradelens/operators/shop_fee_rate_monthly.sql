WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
g AS (SELECT shop_id, CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, sum(gmv_usd) AS gmv FROM ohw WHERE is_bi_excluded = 0 GROUP BY 1, 2, 3),
f AS (SELECT shop_id, CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month,
             CAST(sum(coalesce(commission_fee_usd, 0)) AS DOUBLE) / 1.1 AS commission_fee,
             CAST(sum(coalesce(service_fee_usd, 0)) AS DOUBLE) / 1.1 AS service_fee,
             CAST(sum(coalesce(seller_txn_fee_usd, 0)) AS DOUBLE) / 1.1 AS handling_fee
      FROM olw WHERE is_net_order = 1 AND bi_exclude_reason IS NULL GROUP BY 1, 2, 3),
j AS (SELECT coalesce(g.shop_id, f.shop_id) AS shop_id, coalesce(g.year, f.year) AS year, coalesce(g.month, f.month) AS month,
             g.gmv, coalesce(f.commission_fee, 0) AS commission_fee, coalesce(f.service_fee, 0) AS service_fee,
             coalesce(f.handling_fee, 0) AS handling_fee
      FROM g FULL OUTER JOIN f ON g.shop_id = f.shop_id AND g.year = f.year AND g.month = f.month)
SELECT shop_id, year, month, coalesce(CAST(gmv AS DOUBLE), 0) AS gmv, commission_fee, service_fee, handling_fee,
       commission_fee + service_fee + handling_fee AS total_fee,
       CASE WHEN gmv IS NULL OR gmv = 0 THEN NULL ELSE (commission_fee + service_fee + handling_fee) / CAST(gmv AS DOUBLE) END AS fee_rate
FROM j
