WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
net AS (SELECT *, CASE WHEN pv_voucher_code IS NULL THEN 'none' WHEN starts_with(pv_voucher_code, 'SPGC') THEN 'SPGC' ELSE 'other' END AS code_class FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND is_net_order = 1)
SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, code_class,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(CASE WHEN code_class = 'SPGC' THEN coalesce(sv_rebate_by_platform_amt_usd, 0) ELSE coalesce(pv_rebate_by_platform_amt_usd, 0) + coalesce(sv_rebate_by_platform_amt_usd, 0) END) AS DOUBLE) AS voucher_cost
FROM net GROUP BY ALL
