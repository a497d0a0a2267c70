WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
bm AS (SELECT DISTINCT buyer_id, date_trunc('month', grass_date) AS m FROM ohw),
f AS (SELECT buyer_id, min(m) AS cohort FROM bm GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
c AS (SELECT f.cohort, datediff('month', f.cohort, bm.m) AS months_since, count(*) AS buyers FROM bm JOIN f USING (buyer_id) GROUP BY 1, 2)
SELECT CAST(year(c.cohort) AS INTEGER) AS cohort_year, CAST(month(c.cohort) AS INTEGER) AS cohort_month,
       CAST(c.months_since AS INTEGER) AS months_since, c.buyers, sz.cohort_size,
       CAST(c.buyers AS DOUBLE) / sz.cohort_size AS retention
FROM c JOIN sz USING (cohort)
