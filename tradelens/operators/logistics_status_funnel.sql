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
d AS (SELECT DISTINCT orderid FROM logistics_events WHERE new_status = 5)
SELECT CAST(year(o.grass_date) AS INTEGER) AS year, CAST(month(o.grass_date) AS INTEGER) AS month, count(*) AS orders,
       count(*) FILTER (WHERE pf.ever_scheduled) AS scheduled, count(*) FILTER (WHERE pf.ever_picked_up) AS picked_up,
       count(*) FILTER (WHERE pf.ever_failed) AS failed, count(d.orderid) AS delivered,
       count(*) FILTER (WHERE pf.is_pick_up = 1) AS pickup_counted
FROM ohw o JOIN pf ON pf.order_id = o.order_id LEFT JOIN d ON d.orderid = o.order_id
GROUP BY 1, 2
