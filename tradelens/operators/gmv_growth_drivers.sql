WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
counted AS (
  SELECT year(grass_date) AS y, month(grass_date) AS m, day(grass_date) AS d, buyer_id, gmv_usd FROM ohw WHERE is_bi_excluded = 0),
now AS (SELECT y, m, count(DISTINCT buyer_id) AS b, count(*) AS o, CAST(sum(gmv_usd) AS DOUBLE) AS g FROM counted GROUP BY 1, 2),
before AS (
  SELECT y + 1 AS y, m, count(DISTINCT buyer_id) AS b0, count(*) AS o0, CAST(sum(gmv_usd) AS DOUBLE) AS g0
  FROM counted WHERE NOT (y = 2020 AND m = 9 AND d > 21) GROUP BY 1, 2),
paired AS (
  SELECT *, CASE WHEN g > 0 AND g0 > 0 THEN CASE WHEN g = g0 THEN g ELSE (g - g0) / ln(g / g0) END END AS w
  FROM now JOIN before USING (y, m))
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, g AS gmv, g0 AS gmv_before, g - g0 AS gmv_change,
       w * ln(b / b0) AS from_buyers, w * ln((o / b) / (o0 / b0)) AS from_frequency, w * ln((g / o) / (g0 / o0)) AS from_order_value
FROM paired
