WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers)
SELECT order_id, shop_id, buyer_id, create_datetime, order_be_status, fsv_promotion_id, shipping_carrier, is_bi_excluded, gmv_usd, grass_date FROM oh WHERE grass_date IS NOT NULL
