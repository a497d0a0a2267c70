WITH adq AS (SELECT * FROM ad_spend_daily WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND (is_ads_active = 1 OR has_performance = 1))
SELECT grass_date, count(*) AS ad_rows, sum(CAST(coalesce(ads_expenditure_amt_local, 0) AS DOUBLE)) AS spend_local
FROM adq WHERE grass_date NOT IN (SELECT grass_date FROM fx_rates WHERE grass_region = 'VN') GROUP BY 1
