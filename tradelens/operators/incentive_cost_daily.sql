WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
nip AS (SELECT DISTINCT grass_date, order_id, pv_voucher_code, pv_rebate_by_platform_amt_usd, sv_rebate_by_platform_amt_usd, pv_coin_earn_by_platform_amt_usd, sv_coin_earn_by_platform_amt_usd, item_rebate_by_platform_amt_usd FROM olw WHERE is_net_order = 1),
icl AS (SELECT *, CASE WHEN starts_with(pv_voucher_code, 'SPGC') THEN coalesce(sv_rebate_by_platform_amt_usd, 0) ELSE coalesce(pv_rebate_by_platform_amt_usd, 0) + coalesce(sv_rebate_by_platform_amt_usd, 0) END AS voucher_cost, CASE WHEN starts_with(pv_voucher_code, 'SPGC') THEN coalesce(sv_coin_earn_by_platform_amt_usd, 0) ELSE coalesce(pv_coin_earn_by_platform_amt_usd, 0) + coalesce(sv_coin_earn_by_platform_amt_usd, 0) END AS coin_cost, coalesce(item_rebate_by_platform_amt_usd, 0) AS rebate_cost FROM nip),
icd AS (
  SELECT grass_date, CAST(sum(voucher_cost) AS DOUBLE) AS voucher_cost, CAST(sum(coin_cost) AS DOUBLE) AS coin_cost,
         CAST(sum(rebate_cost) AS DOUBLE) AS rebate_cost
  FROM icl GROUP BY 1)
SELECT * FROM icd
