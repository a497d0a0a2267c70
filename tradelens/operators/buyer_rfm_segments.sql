WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
s AS (SELECT buyer_id, CAST(DATE '2021-09-22' - max(grass_date) AS INTEGER) AS recency_days, count(DISTINCT order_id) AS frequency, CAST(sum(gmv_usd) AS DOUBLE) AS monetary FROM ohw WHERE is_bi_excluded = 0 GROUP BY 1),
n AS (SELECT count(*) AS n FROM s)
SELECT buyer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY recency_days ASC, buyer_id ASC) - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY frequency DESC, buyer_id ASC) - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY monetary DESC, buyer_id ASC) - 1) / n) AS INTEGER) AS m_score
FROM s, n
