WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
olw AS (SELECT * FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
frd AS (
  SELECT grass_date,
         CAST(sum(CASE WHEN is_net_order = 1 THEN commission_fee_usd ELSE 0 END) AS DOUBLE) / 1.1 AS commission_fee,
         CAST(sum(CASE WHEN is_net_order = 1 THEN service_fee_usd ELSE 0 END) AS DOUBLE) / 1.1 AS service_fee,
         CAST(sum(CASE WHEN is_net_order = 1 THEN seller_txn_fee_usd ELSE 0 END) AS DOUBLE) / 1.1 AS handling_fee
  FROM olw WHERE bi_exclude_reason IS NULL GROUP BY 1)
SELECT * FROM frd
