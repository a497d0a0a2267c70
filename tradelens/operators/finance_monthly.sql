WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
ex AS (SELECT grass_date, exchange_rate FROM fx_rates WHERE grass_region = 'VN' AND grass_date >= DATE '2015-01-01'),
ads AS (
  SELECT a.grass_date, a.shop_id, a.ads_expenditure_amt_local, e.exchange_rate
  FROM ad_spend_daily a LEFT JOIN ex e ON e.grass_date = a.grass_date
  WHERE a.grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND (a.is_ads_active = 1 OR a.has_performance = 1)),
ard AS (
  SELECT grass_date,
         sum(CAST(coalesce(ads_expenditure_amt_local, 0) AS DOUBLE)) / nullif(avg(exchange_rate), 0) / 1.1 AS paid_ads_rev
  FROM ads GROUP BY 1),
frd AS (
  SELECT grass_date,
         CAST(sum(CASE WHEN is_net_order = 1 THEN commission_fee_usd ELSE 0 END) AS DOUBLE) / 1.1 AS commission_fee,
         CAST(sum(CASE WHEN is_net_order = 1 THEN service_fee_usd ELSE 0 END) AS DOUBLE) / 1.1 AS service_fee,
         CAST(sum(CASE WHEN is_net_order = 1 THEN seller_txn_fee_usd ELSE 0 END) AS DOUBLE) / 1.1 AS handling_fee
  FROM olw WHERE bi_exclude_reason IS NULL GROUP BY 1),
nip AS (SELECT DISTINCT grass_date, order_id, pv_voucher_code, pv_rebate_by_platform_amt_usd, sv_rebate_by_platform_amt_usd, pv_coin_earn_by_platform_amt_usd, sv_coin_earn_by_platform_amt_usd, item_rebate_by_platform_amt_usd FROM olw WHERE is_net_order = 1),
icl AS (SELECT *, CASE WHEN starts_with(pv_voucher_code, 'SPGC') THEN coalesce(sv_rebate_by_platform_amt_usd, 0) ELSE coalesce(pv_rebate_by_platform_amt_usd, 0) + coalesce(sv_rebate_by_platform_amt_usd, 0) END AS voucher_cost, CASE WHEN starts_with(pv_voucher_code, 'SPGC') THEN coalesce(sv_coin_earn_by_platform_amt_usd, 0) ELSE coalesce(pv_coin_earn_by_platform_amt_usd, 0) + coalesce(sv_coin_earn_by_platform_amt_usd, 0) END AS coin_cost, coalesce(item_rebate_by_platform_amt_usd, 0) AS rebate_cost FROM nip),
icd AS (
  SELECT grass_date, CAST(sum(voucher_cost) AS DOUBLE) AS voucher_cost, CAST(sum(coin_cost) AS DOUBLE) AS coin_cost,
         CAST(sum(rebate_cost) AS DOUBLE) AS rebate_cost
  FROM icl GROUP BY 1),
fm AS (
  SELECT CAST(year(c.grass_date) AS INTEGER) AS year, CAST(month(c.grass_date) AS INTEGER) AS month,
         sum(coalesce(c.voucher_cost, 0)) AS voucher_cost, sum(coalesce(c.coin_cost, 0)) AS coin_cost,
         sum(coalesce(c.rebate_cost, 0)) AS rebate_cost, sum(coalesce(r.service_fee, 0)) AS service_fee,
         sum(coalesce(r.handling_fee, 0)) AS handling_fee, sum(coalesce(r.commission_fee, 0)) AS commission_fee,
         sum(coalesce(p.paid_ads_rev, 0)) AS paid_ads_rev
  FROM icd c LEFT JOIN frd r ON r.grass_date = c.grass_date LEFT JOIN ard p ON p.grass_date = c.grass_date
  GROUP BY 1, 2)
SELECT * FROM fm
