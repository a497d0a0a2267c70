WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
am AS (SELECT DISTINCT shop_id, (year(grass_date) * 12 + month(grass_date) - 1) AS mi FROM ohw),
spine AS (SELECT unnest(range(min(mi), max(mi) + 1)) AS mi FROM am),
act AS (SELECT mi, count(*) AS active_sellers FROM am GROUP BY 1),
nw AS (SELECT first_mi AS mi, count(*) AS new_sellers FROM (SELECT shop_id, min(mi) AS first_mi FROM am GROUP BY 1) t GROUP BY 1),
ret AS (SELECT c.mi, count(*) AS retained_sellers FROM am c JOIN am p ON p.shop_id = c.shop_id AND p.mi = c.mi - 1 GROUP BY 1),
chu AS (SELECT p.mi + 1 AS mi, count(*) AS churned_sellers FROM am p LEFT JOIN am c ON c.shop_id = p.shop_id AND c.mi = p.mi + 1 WHERE c.shop_id IS NULL GROUP BY 1)
SELECT CAST(s.mi // 12 AS INTEGER) AS year, CAST(s.mi % 12 + 1 AS INTEGER) AS month,
       coalesce(a.active_sellers, 0) AS active_sellers, coalesce(n.new_sellers, 0) AS new_sellers,
       coalesce(r.retained_sellers, 0) AS retained_sellers, coalesce(c.churned_sellers, 0) AS churned_sellers
FROM spine s LEFT JOIN act a USING (mi) LEFT JOIN nw n USING (mi) LEFT JOIN ret r USING (mi) LEFT JOIN chu c USING (mi)
