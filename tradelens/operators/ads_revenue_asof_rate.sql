WITH adq AS (SELECT * FROM ad_spend_daily WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND (is_ads_active = 1 OR has_performance = 1)),
d AS (SELECT grass_date, sum(CAST(coalesce(ads_expenditure_amt_local, 0) AS DOUBLE)) AS spend FROM adq GROUP BY 1),
vn AS (SELECT grass_date AS rate_date, exchange_rate FROM fx_rates WHERE grass_region = 'VN')
SELECT d.grass_date, vn.rate_date, vn.exchange_rate, d.spend / nullif(vn.exchange_rate, 0) / 1.1 AS paid_ads_rev
FROM d ASOF LEFT JOIN vn ON d.grass_date >= vn.rate_date
