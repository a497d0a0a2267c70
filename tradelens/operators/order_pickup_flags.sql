WITH ms AS (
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
  FROM order_headers o LEFT JOIN ms m ON m.orderid = o.order_id)
SELECT * FROM pf
