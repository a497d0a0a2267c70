WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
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
  SELECT shopid, grass_date, order_id, is_pick_up, CAST(scheduled_net_cpo AS DECIMAL(28, 2)) AS scheduled_net_cpo FROM leg)
SELECT CAST(year(s.grass_date) AS INTEGER) AS year, CAST(month(s.grass_date) AS INTEGER) AS month, trim(o.shipping_carrier, ' ') AS carrier, count(*) AS shipments,
       count(DISTINCT s.order_id) AS orders, count(DISTINCT CASE WHEN s.is_pick_up = 1 THEN s.order_id END) AS picked_up_orders,
       CAST(sum(CASE WHEN s.is_pick_up = 1 THEN coalesce(s.scheduled_net_cpo, 0) ELSE 0 END) AS DOUBLE) AS logistics_cost
FROM ss s JOIN order_headers o ON o.order_id = s.order_id
WHERE s.grass_date < DATE '2021-09-22'
GROUP BY 1, 2, 3
