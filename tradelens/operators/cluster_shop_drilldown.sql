WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
ms AS (
  SELECT orderid,
         bool_or(new_status = 1) AS ever_scheduled,
         bool_or(new_status = 2) AS ever_picked_up,
         bool_or(new_status = 4) AS ever_failed
  FROM logistics_events GROUP BY orderid),
pf AS (
  SELECT o.order_id,
         coalesce(m.ever_scheduled, false) AS ever_scheduled,
         coalesce(m.ever_picked_up, false) AS ever_picked_up,
         coalesce(m.ever_failed, false) AS ever_failed,
         CASE WHEN coalesce(m.ever_picked_up, false) THEN 1
              WHEN coalesce(m.ever_scheduled, false) AND NOT coalesce(m.ever_failed, false)
                   AND o.order_be_status IS NOT NULL AND o.order_be_status <> 'INVALID' THEN 1
              WHEN o.order_be_status IN ('UNPAID', 'PAID', 'COMPLETED', 'ESCROW_CREATED', 'ESCROW_PENDING', 'ESCROW_VERIFIED', 'ESCROW_PAYOUT', 'ESCROW_PAID') THEN 1
              ELSE 0 END AS is_pick_up
  FROM order_headers o LEFT JOIN ms m ON m.orderid = o.order_id),
ep AS (
  SELECT promotionid, fsv_type, promotion_name, ingestion_timestamp,
         CASE WHEN regexp_full_match(promotionid, '[0-9]+') THEN TRY_CAST(promotionid AS BIGINT) END AS promotion_key
  FROM fsv_promotions
  WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM fsv_promotions)
    AND contains(fsv_type, 'FSS')),
cur AS (
  SELECT o.shop_id AS shopid, o.grass_date, o.order_id, pf.is_pick_up, c.scheduled_net_cpo
  FROM oh o
  JOIN (SELECT orderid, sum(scheduled_net_cpo) AS scheduled_net_cpo FROM shipping_costs GROUP BY orderid) c
    ON c.orderid = o.order_id
  JOIN pf ON pf.order_id = o.order_id
  WHERE o.grass_date BETWEEN DATE '2021-01-01' AND DATE '2021-09-21'
    AND o.fsv_promotion_id IN (SELECT promotion_key FROM ep)
    AND trim(o.shipping_carrier, ' ') NOT IN ('Nhanh', 'TiếtKiệm', 'HỏaTốc')),
leg AS (
  SELECT DISTINCT o.shop_id AS shopid, o.grass_date, o.order_id, pf.is_pick_up, c.scheduled_net_cpo
  FROM oh o
  JOIN shipping_costs_2020 c ON c.orderid = o.order_id
  JOIN pf ON pf.order_id = o.order_id
  WHERE o.grass_date BETWEEN DATE '2020-07-01' AND DATE '2020-12-31'
    AND o.fsv_promotion_id IN (SELECT promotion_key FROM ep)
    AND trim(o.shipping_carrier, ' ') NOT IN ('Nhanh', 'TiếtKiệm', 'HỏaTốc')),
ss AS (
  SELECT shopid, grass_date, order_id, is_pick_up, CAST(scheduled_net_cpo AS DECIMAL(28, 2)) AS scheduled_net_cpo FROM cur
  UNION
  SELECT shopid, grass_date, order_id, is_pick_up, CAST(scheduled_net_cpo AS DECIMAL(28, 2)) AS scheduled_net_cpo FROM leg),
pairs AS (
  SELECT o.*, s.is_pick_up, s.scheduled_net_cpo
  FROM ohw o LEFT JOIN ss s ON s.order_id = o.order_id),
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
ps AS (
  SELECT CAST(year(p.grass_date) AS INTEGER) AS year, CAST(month(p.grass_date) AS INTEGER) AS month,
         coalesce(f.cluster, 'Others') AS cluster, p.shop_id,
         count(DISTINCT CASE WHEN is_bi_excluded = 0 THEN order_id END) AS orders,
         sum(CASE WHEN is_bi_excluded = 0 THEN gmv_usd ELSE 0 END) AS gmv
  FROM pairs p LEFT JOIN sdc f ON f.shop_id = p.shop_id AND f.grass_date = p.grass_date
  GROUP BY 1, 2, 3, 4),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, cluster ORDER BY gmv DESC, shop_id ASC) AS rank,
         sum(gmv) OVER (PARTITION BY year, month, cluster) AS cluster_gmv,
         sum(orders) OVER (PARTITION BY year, month, cluster) AS cluster_orders
  FROM ps)
SELECT year, month, cluster, CAST(rank AS INTEGER) AS rank, shop_id, orders, CAST(gmv AS DOUBLE) AS gmv,
       CAST(gmv AS DOUBLE) / nullif(CAST(cluster_gmv AS DOUBLE), 0) AS gmv_share,
       CAST(orders AS DOUBLE) / nullif(CAST(cluster_orders AS DOUBLE), 0) AS orders_share
FROM rk WHERE rank <= 10
