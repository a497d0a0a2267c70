WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
c AS (SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, shop_id, count(*) AS n FROM olw GROUP BY 1, 2, 3)
SELECT year, month, shop_id, line_share FROM (
  SELECT year, month, shop_id, n / sum(n) OVER (PARTITION BY year, month) AS line_share FROM c) t
WHERE line_share >= 0.01
