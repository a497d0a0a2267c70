WITH t AS (SELECT max(ingestion_timestamp) AS new_ts, (SELECT max(ingestion_timestamp) FROM fsv_promotions WHERE ingestion_timestamp < (SELECT max(ingestion_timestamp) FROM fsv_promotions)) AS old_ts FROM fsv_promotions),
n AS (SELECT DISTINCT promotionid, fsv_type, promotion_name FROM fsv_promotions, t WHERE ingestion_timestamp = t.new_ts),
o AS (SELECT DISTINCT promotionid, fsv_type, promotion_name FROM fsv_promotions, t WHERE ingestion_timestamp = t.old_ts),
d AS (SELECT coalesce(n.promotionid, o.promotionid) AS promotionid,
         CASE WHEN o.promotionid IS NULL THEN 'added' WHEN n.promotionid IS NULL THEN 'removed'
              WHEN n.fsv_type IS DISTINCT FROM o.fsv_type OR n.promotion_name IS DISTINCT FROM o.promotion_name THEN 'changed' END AS change,
         o.fsv_type AS old_fsv_type, n.fsv_type AS new_fsv_type
  FROM n FULL OUTER JOIN o ON n.promotionid = o.promotionid)
SELECT * FROM d WHERE change IS NOT NULL
