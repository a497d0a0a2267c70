SELECT DISTINCT log_id, orderid, old_status, new_status, ctime FROM logistics_events
