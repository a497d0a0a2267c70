WITH e AS (SELECT DISTINCT log_id, orderid, old_status, new_status, ctime FROM logistics_events),
l AS (SELECT orderid, new_status AS last_status FROM (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY ctime DESC, log_id DESC) AS rn FROM e) t WHERE rn = 1)
SELECT e.orderid,
       min(ctime) FILTER (WHERE new_status = 1) AS first_scheduled_at,
       min(ctime) FILTER (WHERE new_status = 2) AS first_picked_up_at,
       min(ctime) FILTER (WHERE new_status = 4) AS first_failed_at,
       any_value(l.last_status) AS last_status,
       count(DISTINCT log_id) AS events
FROM e JOIN l USING (orderid) GROUP BY e.orderid
