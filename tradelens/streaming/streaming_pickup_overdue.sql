WITH times AS (
  SELECT orderid, min(ctime) FILTER (new_status = 1) AS scheduled_at, min(ctime) FILTER (new_status = 2) AS picked_up_at,
         min(ctime) FILTER (new_status IN (2, 8)) AS cleared_at
  FROM logistics_events GROUP BY orderid)
SELECT orderid, scheduled_at, scheduled_at + INTERVAL 48 HOUR AS deadline_at, picked_up_at
FROM times
WHERE scheduled_at + INTERVAL 48 HOUR < (SELECT max(ctime) FROM logistics_events)
  AND (cleared_at IS NULL OR cleared_at > scheduled_at + INTERVAL 48 HOUR)
