SELECT order_id, shop_id, create_datetime, item_id, item_name, level1_category, is_net_order, bi_exclude_reason, pv_voucher_code, commission_fee_usd, service_fee_usd, seller_txn_fee_usd, pv_rebate_by_platform_amt_usd, sv_rebate_by_platform_amt_usd, pv_coin_earn_by_platform_amt_usd, sv_coin_earn_by_platform_amt_usd, item_rebate_by_platform_amt_usd, count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) >= 2
