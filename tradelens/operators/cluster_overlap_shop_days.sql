WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
cg AS (SELECT * FROM category_clusters WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM category_clusters)),
cbd AS (SELECT DISTINCT shop_id, grass_date FROM shop_days WHERE is_cb_shop = 1),
sdc AS (
  SELECT DISTINCT l.grass_date, l.shop_id,
         CASE WHEN cbd.shop_id IS NOT NULL THEN 'CB' ELSE coalesce(cg.group_cat, 'Others') END AS cluster
  FROM olw l
  LEFT JOIN cbd ON cbd.shop_id = l.shop_id AND cbd.grass_date = l.grass_date
  LEFT JOIN cg ON cg.cat = l.level1_category)
SELECT grass_date, shop_id, count(*) AS clusters, list_sort(list(cluster)) AS cluster_list
FROM sdc GROUP BY 1, 2 HAVING count(*) >= 2
