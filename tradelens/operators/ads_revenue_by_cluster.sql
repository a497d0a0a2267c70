WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
cg AS (SELECT * FROM category_clusters WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM category_clusters)),
cbd AS (SELECT DISTINCT shop_id, grass_date FROM shop_days WHERE is_cb_shop = 1),
sdc AS (
  SELECT DISTINCT l.grass_date, l.shop_id,
         CASE WHEN cbd.shop_id IS NOT NULL THEN 'CB' ELSE coalesce(cg.group_cat, 'Others') END AS cluster
  FROM olw l
  LEFT JOIN cbd ON cbd.shop_id = l.shop_id AND cbd.grass_date = l.grass_date
  LEFT JOIN cg ON cg.cat = l.level1_category),
ex AS (SELECT grass_date, exchange_rate FROM fx_rates WHERE grass_region = 'VN' AND grass_date >= DATE '2015-01-01'),
ads AS (
  SELECT a.grass_date, a.shop_id, a.ads_expenditure_amt_local, e.exchange_rate
  FROM ad_spend_daily a LEFT JOIN ex e ON e.grass_date = a.grass_date
  WHERE a.grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND (a.is_ads_active = 1 OR a.has_performance = 1)),
arc AS (
  SELECT CAST(year(a.grass_date) AS INTEGER) AS year, CAST(month(a.grass_date) AS INTEGER) AS month,
         coalesce(f.cluster, 'Others') AS cluster,
         sum(CAST(coalesce(a.ads_expenditure_amt_local, 0) AS DOUBLE)) / nullif(avg(a.exchange_rate), 0) / 1.1 AS paid_ads_rev
  FROM ads a LEFT JOIN sdc f ON f.grass_date = a.grass_date AND f.shop_id = a.shop_id
  GROUP BY 1, 2, 3)
SELECT * FROM arc
