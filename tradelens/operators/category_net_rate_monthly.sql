WITH ol AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_lines),
m AS (
  SELECT CAST(year(grass_date) AS INTEGER) AS year, CAST(month(grass_date) AS INTEGER) AS month, level1_category,
         count(*) AS lines, count(*) FILTER (WHERE is_net_order = 1) AS net_lines,
         count(*) FILTER (WHERE bi_exclude_reason IS NOT NULL) AS excluded_lines
  FROM ol WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'
  GROUP BY 1, 2, 3)
SELECT year, month, level1_category, lines, net_lines, excluded_lines,
       CAST(net_lines AS DOUBLE) / nullif(CAST(lines AS DOUBLE), 0) AS net_rate,
       CAST(excluded_lines AS DOUBLE) / nullif(CAST(lines AS DOUBLE), 0) AS excluded_rate
FROM m
