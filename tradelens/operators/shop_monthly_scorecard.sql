WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
adq AS (SELECT * FROM ad_spend_daily WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND (is_ads_active = 1 OR has_performance = 1)),
o AS (SELECT shop_id, CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, count(DISTINCT CASE WHEN is_bi_excluded = 0 THEN order_id END) AS orders, CAST(sum(CASE WHEN is_bi_excluded = 0 THEN gmv_usd ELSE 0 END) AS DOUBLE) AS gmv, count(DISTINCT buyer_id) AS buyers FROM ohw GROUP BY 1, 2, 3),
l AS (SELECT shop_id, CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, CAST(sum(coalesce(commission_fee_usd, 0)) AS DOUBLE) / 1.1 AS commission_fee FROM olw WHERE is_net_order = 1 AND bi_exclude_reason IS NULL GROUP BY 1, 2, 3),
a AS (SELECT shop_id, CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, sum(CAST(coalesce(ads_expenditure_amt_local, 0) AS DOUBLE)) AS ad_spend_local FROM adq GROUP BY 1, 2, 3)
SELECT o.shop_id, o.year, o.month, o.orders, o.gmv, o.buyers,
       coalesce(l.commission_fee, 0) AS commission_fee, coalesce(a.ad_spend_local, 0) AS ad_spend_local
FROM o LEFT JOIN l USING (shop_id, year, month) LEFT JOIN a USING (shop_id, year, month)
