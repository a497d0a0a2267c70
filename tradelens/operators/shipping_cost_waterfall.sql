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
costs AS (
  SELECT 'current' AS source, orderid, sum(scheduled_net_cpo) AS cost FROM shipping_costs GROUP BY orderid
  UNION ALL
  SELECT DISTINCT 'legacy', orderid, scheduled_net_cpo FROM shipping_costs_2020),
judged AS (
  SELECT c.source, c.orderid, c.cost,
         CASE WHEN o.order_id IS NULL THEN 'no_order'
              WHEN o.grass_date IS NULL OR o.grass_date >= DATE '2021-09-22' THEN 'outside_period'
              WHEN c.source = 'current' AND o.grass_date < DATE '2021-01-01' THEN 'outside_period'
              WHEN c.source = 'legacy' AND o.grass_date NOT BETWEEN DATE '2020-07-01' AND DATE '2020-12-31' THEN 'outside_period'
              WHEN o.fsv_promotion_id IS NULL OR o.fsv_promotion_id NOT IN (SELECT promotion_key FROM ep WHERE promotion_key IS NOT NULL) THEN 'no_promotion'
              WHEN o.shipping_carrier IS NULL OR trim(o.shipping_carrier, ' ') IN ('Nhanh', 'TiếtKiệm', 'HỏaTốc') THEN 'carrier'
              WHEN pf.is_pick_up = 0 THEN 'not_picked_up'
              ELSE 'reported' END AS outcome
  FROM costs c LEFT JOIN oh o ON o.order_id = c.orderid LEFT JOIN pf ON pf.order_id = c.orderid)
SELECT source, outcome, count(DISTINCT orderid) AS orders, CAST(sum(coalesce(cost, 0)) AS DOUBLE) AS cost
FROM judged GROUP BY 1, 2
