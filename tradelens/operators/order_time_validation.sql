SELECT order_id, create_datetime, CASE WHEN create_datetime IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM order_headers WHERE (CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END) IS NULL
