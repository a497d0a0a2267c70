WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
cg AS (SELECT * FROM category_clusters WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM category_clusters)),
cbd AS (SELECT DISTINCT shop_id, grass_date FROM shop_days WHERE is_cb_shop = 1),
sdc AS (
  SELECT DISTINCT l.grass_date, l.shop_id,
         CASE WHEN cbd.shop_id IS NOT NULL THEN 'CB' ELSE coalesce(cg.group_cat, 'Others') END AS cluster
  FROM olw l
  LEFT JOIN cbd ON cbd.shop_id = l.shop_id AND cbd.grass_date = l.grass_date
  LEFT JOIN cg ON cg.cat = l.level1_category),
bc AS (
  SELECT DISTINCT CAST(year(o.grass_date) AS INTEGER) AS year, CAST(month(o.grass_date) AS INTEGER) AS month,
         o.buyer_id, coalesce(f.cluster, 'Others') AS cluster
  FROM ohw o LEFT JOIN sdc f ON f.shop_id = o.shop_id AND f.grass_date = o.grass_date
  WHERE o.buyer_id IS NOT NULL),
pb AS (SELECT year, month, buyer_id, count(*) AS n FROM bc GROUP BY 1, 2, 3)
SELECT year, month, count(*) AS buyers, sum(n) AS cluster_buyer_sum,
       count(*) FILTER (WHERE n >= 2) AS multi_cluster_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS multi_cluster_share
FROM pb GROUP BY 1, 2
