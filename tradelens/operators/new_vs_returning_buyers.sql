WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
bm AS (SELECT DISTINCT buyer_id, date_trunc('month', grass_date) AS m FROM ohw),
f AS (SELECT buyer_id, min(m) AS first_m FROM bm GROUP BY 1)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       count(*) AS active_buyers, count(*) FILTER (WHERE m = first_m) AS new_buyers,
       count(*) FILTER (WHERE m <> first_m) AS returning_buyers
FROM bm JOIN f USING (buyer_id) GROUP BY 1, 2
