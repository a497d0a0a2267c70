WITH d AS (SELECT DISTINCT * FROM ad_spend_daily)
SELECT grass_date, shop_id, count(DISTINCT ad_id) AS adverts,
       sum(CAST(coalesce(ads_expenditure_amt_local, 0) AS DOUBLE)) AS spend_local,
       CAST(sum(impression_cnt) AS BIGINT) AS impressions,
       count(DISTINCT ad_id) FILTER (WHERE is_ads_active = 1) AS active_adverts
FROM d GROUP BY 1, 2
