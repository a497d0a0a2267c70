WITH oh AS (SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS grass_date FROM order_headers),
ohw AS (SELECT * FROM oh WHERE grass_date BETWEEN DATE '2015-01-01' AND DATE '2021-09-21' AND is_bi_excluded = 0),
ranked AS (SELECT buyer_id, grass_date, row_number() OVER (PARTITION BY buyer_id ORDER BY grass_date) AS pos FROM ohw),
firsts AS (SELECT buyer_id, max(CASE WHEN pos = 1 THEN grass_date END) AS first_day, max(CASE WHEN pos = 2 THEN grass_date END) AS second_day FROM ranked GROUP BY 1),
gaps AS (SELECT buyer_id, first_day, datediff('day', first_day, second_day) AS gap FROM firsts),
b AS (SELECT date_trunc('month', first_day) AS cohort,
             CASE WHEN gap IS NULL THEN NULL WHEN gap >= 366 THEN 366 WHEN gap >= 181 THEN 181 WHEN gap >= 91 THEN 91 WHEN gap >= 31 THEN 31 WHEN gap >= 8 THEN 8 WHEN gap >= 1 THEN 1 ELSE 0 END AS bucket_start_days
      FROM gaps),
c AS (SELECT cohort, bucket_start_days, count(*) AS buyers FROM b GROUP BY 1, 2)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
       CASE bucket_start_days WHEN 0 THEN 'same day' WHEN 1 THEN '1-7 days' WHEN 8 THEN '8-30 days' WHEN 31 THEN '31-90 days'
            WHEN 91 THEN '91-180 days' WHEN 181 THEN '181-365 days' WHEN 366 THEN 'over 365 days' ELSE 'no repeat' END AS interval_bucket,
       CAST(bucket_start_days AS INTEGER) AS bucket_start_days, buyers,
       sum(buyers) OVER (PARTITION BY cohort) AS cohort_size,
       CAST(buyers AS DOUBLE) / sum(buyers) OVER (PARTITION BY cohort) AS share
FROM c
