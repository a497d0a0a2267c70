WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'),
days AS (SELECT CAST(d AS DATE) AS grass_date FROM generate_series(CAST(DATE '2015-01-01' AS TIMESTAMP), CAST(DATE '2021-09-21' AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
dg AS (
  SELECT d.grass_date, coalesce(CAST(x.gmv AS DOUBLE), 0) AS gmv
  FROM days d LEFT JOIN (SELECT grass_date, sum(gmv_usd) AS gmv FROM ohw WHERE is_bi_excluded = 0 GROUP BY 1) x
    ON x.grass_date = d.grass_date),
st AS (SELECT grass_date, gmv,
         avg(gmv) OVER (ORDER BY grass_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
         stddev_pop(gmv) OVER (ORDER BY grass_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_std
  FROM dg)
SELECT grass_date, gmv, baseline_mean, baseline_std, (gmv - baseline_mean) / nullif(baseline_std, 0) AS z_score
FROM st WHERE grass_date >= DATE '2015-01-29' AND abs((gmv - baseline_mean) / nullif(baseline_std, 0)) >= 3
