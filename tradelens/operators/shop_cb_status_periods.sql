WITH r AS (SELECT DISTINCT shop_id, grass_date, is_cb_shop FROM shop_days),
isl AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY grass_date) - row_number() OVER (PARTITION BY shop_id, is_cb_shop ORDER BY grass_date) AS grp FROM r)
SELECT shop_id, min(grass_date) AS valid_from, max(grass_date) AS valid_to, is_cb_shop, count(*) AS days
FROM isl GROUP BY shop_id, is_cb_shop, grp
