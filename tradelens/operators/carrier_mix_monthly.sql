WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
k AS (SELECT *, CASE WHEN shipping_carrier IS NULL OR regexp_replace(nfc_normalize(shipping_carrier), '[ \t\n\r\f\v]', '', 'g') = '' THEN 'unknown' ELSE lower(regexp_replace(nfc_normalize(shipping_carrier), '[ \t\n\r\f\v]', '', 'g')) END AS carrier_key FROM ohw)
SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, carrier_key, count(DISTINCT order_id) AS orders,
       CAST(sum(CASE WHEN is_bi_excluded = 0 THEN gmv_usd ELSE 0 END) AS DOUBLE) AS gmv,
       count(DISTINCT CASE WHEN trim(shipping_carrier, ' ') IN ('Nhanh', 'TiếtKiệm', 'HỏaTốc') THEN order_id END) AS report_excluded
FROM k GROUP BY 1, 2, 3
