WITH ex AS (SELECT grass_date, exchange_rate FROM fx_rates WHERE grass_region = 'VN' AND grass_date >= DATE '2015-01-01'),
ads AS (
  SELECT a.grass_date, a.shop_id, a.ads_expenditure_amt_local, e.exchange_rate
  FROM ad_spend_daily a LEFT JOIN ex e ON e.grass_date = a.grass_date
  WHERE a.grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND (a.is_ads_active = 1 OR a.has_performance = 1)),
ard AS (
  SELECT grass_date,
         sum(CAST(coalesce(ads_expenditure_amt_local, 0) AS DOUBLE)) / nullif(avg(exchange_rate), 0) / 1.1 AS paid_ads_rev
  FROM ads GROUP BY 1)
SELECT * FROM ard
