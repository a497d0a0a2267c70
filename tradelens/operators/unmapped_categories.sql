WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
cc AS (SELECT DISTINCT cat FROM category_clusters WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM category_clusters)),
u AS (SELECT level1_category, count(*) AS lines, count(DISTINCT order_id) AS orders FROM olw WHERE level1_category IS NULL OR level1_category NOT IN (SELECT cat FROM cc) GROUP BY 1),
sug AS (SELECT lower(regexp_replace(cat, '^\s+|\s+$', '', 'g')) AS k, min(cat) AS suggested_cat FROM cc GROUP BY 1)
SELECT u.level1_category, u.lines, u.orders, s.suggested_cat
FROM u LEFT JOIN sug s ON s.k = lower(regexp_replace(u.level1_category, '^\s+|\s+$', '', 'g'))
