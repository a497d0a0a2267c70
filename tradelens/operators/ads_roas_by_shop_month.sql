WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
ex AS (SELECT grass_date, exchange_rate FROM fx_rates WHERE grass_region = 'VN' AND grass_date >= DATE '2015-01-01'),
adq AS (SELECT * FROM ad_spend_daily WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND (is_ads_active = 1 OR has_performance = 1)),
a AS (SELECT a.shop_id, CAST(year(a.grass_date) AS INTEGER) AS year, CAST(month(a.grass_date) AS INTEGER) AS month, sum(CAST(coalesce(a.ads_expenditure_amt_local, 0) AS DOUBLE)) / nullif(avg(e.exchange_rate), 0) / 1.1 AS paid_ads_rev FROM adq a LEFT JOIN ex e ON e.grass_date = a.grass_date GROUP BY 1, 2, 3),
g AS (SELECT shop_id, CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, CAST(sum(gmv_usd) AS DOUBLE) AS gmv FROM ohw WHERE is_bi_excluded = 0 GROUP BY 1, 2, 3)
SELECT a.shop_id, a.year, a.month, a.paid_ads_rev, coalesce(g.gmv, 0) AS gmv, coalesce(g.gmv, 0) / nullif(a.paid_ads_rev, 0) AS roas
FROM a LEFT JOIN g USING (shop_id, year, month)
