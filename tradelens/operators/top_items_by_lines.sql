WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
c AS (SELECT level1_category, item_id, min(item_name) AS item_name, count(*) AS line_count FROM olw WHERE is_net_order = 1 AND level1_category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY level1_category ORDER BY line_count DESC, item_id ASC) AS rank FROM c)
SELECT level1_category, CAST(rank AS INTEGER) AS rank, item_id, item_name, line_count FROM r WHERE rank <= 10
