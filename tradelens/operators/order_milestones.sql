WITH ms AS (
  SELECT orderid,
         bool_or(new_status = 1) AS ever_scheduled,
         bool_or(new_status = 2) AS ever_picked_up,
         bool_or(new_status = 4) AS ever_failed
  FROM logistics_events GROUP BY orderid)
SELECT orderid, ever_scheduled, ever_picked_up, ever_failed FROM ms
