SELECT orderid, scheduled_at, picked_up_at, (epoch_us(picked_up_at) - epoch_us(scheduled_at)) / 3600000000.0 AS lead_hours
FROM (SELECT orderid, min(ctime) FILTER (WHERE new_status = 1) AS scheduled_at, min(ctime) FILTER (WHERE new_status = 2) AS picked_up_at
      FROM logistics_events GROUP BY orderid) t
WHERE scheduled_at IS NOT NULL AND picked_up_at IS NOT NULL
