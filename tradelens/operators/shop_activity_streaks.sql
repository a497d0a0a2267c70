WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
sd AS (SELECT DISTINCT shop_id, grass_date FROM ohw),
isl AS (SELECT shop_id, grass_date, grass_date - CAST(row_number() OVER (PARTITION BY shop_id ORDER BY grass_date) AS INTEGER) AS grp FROM sd)
SELECT shop_id, min(grass_date) AS streak_start, max(grass_date) AS streak_end,
       CAST(max(grass_date) - min(grass_date) + 1 AS INTEGER) AS days
FROM isl GROUP BY shop_id, grp
