WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines)
SELECT order_id, shop_id, create_datetime, item_id, item_name, level1_category, is_net_order, bi_exclude_reason, pv_voucher_code, commission_fee_usd, service_fee_usd, seller_txn_fee_usd, pv_rebate_by_platform_amt_usd, sv_rebate_by_platform_amt_usd, pv_coin_earn_by_platform_amt_usd, sv_coin_earn_by_platform_amt_usd, item_rebate_by_platform_amt_usd, grass_date FROM ol WHERE order_id IS NOT NULL AND shop_id IS NOT NULL AND grass_date IS NOT NULL
