WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
nic AS (
  SELECT DISTINCT grass_date, order_id, shop_id, bi_exclude_reason, pv_voucher_code,
         commission_fee_usd, service_fee_usd, seller_txn_fee_usd, pv_rebate_by_platform_amt_usd, sv_rebate_by_platform_amt_usd, pv_coin_earn_by_platform_amt_usd, sv_coin_earn_by_platform_amt_usd, item_rebate_by_platform_amt_usd
  FROM olw WHERE is_net_order = 1)
SELECT * FROM nic
