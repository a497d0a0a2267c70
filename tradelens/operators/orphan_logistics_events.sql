SELECT orderid, count(DISTINCT log_id) AS events, min(ctime) AS first_ctime, max(ctime) AS last_ctime
FROM logistics_events e
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = e.orderid)
GROUP BY orderid
