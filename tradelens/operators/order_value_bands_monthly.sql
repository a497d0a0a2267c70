WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT *, CAST(gmv_usd AS DOUBLE) AS g FROM oh
        WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND coalesce(is_bi_excluded = 0, false)),
banded AS (
  SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, gmv_usd,
         CASE WHEN g IS NULL THEN 'unknown' WHEN g < 0 THEN 'below 0' WHEN g >= 250 THEN '250 and over'
              WHEN g >= 100 THEN '100-250' WHEN g >= 50 THEN '50-100' WHEN g >= 25 THEN '25-50'
              WHEN g >= 10 THEN '10-25' WHEN g >= 5 THEN '5-10' ELSE '0-5' END AS band,
         CASE WHEN g IS NULL OR g < 0 THEN NULL WHEN g >= 250 THEN 250.0 WHEN g >= 100 THEN 100.0
              WHEN g >= 50 THEN 50.0 WHEN g >= 25 THEN 25.0 WHEN g >= 10 THEN 10.0 WHEN g >= 5 THEN 5.0
              ELSE 0.0 END AS band_start_usd
  FROM ohw),
agg AS (
  SELECT year, month, band, band_start_usd, count(*) AS orders, CAST(sum(gmv_usd) AS DOUBLE) AS gmv
  FROM banded GROUP BY 1, 2, 3, 4)
SELECT year, month, band, CAST(band_start_usd AS DOUBLE) AS band_start_usd, orders, gmv,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY year, month) AS order_share
FROM agg
