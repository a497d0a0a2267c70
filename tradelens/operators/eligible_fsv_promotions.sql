WITH ep AS (
  SELECT promotionid, fsv_type, promotion_name, ingestion_timestamp,
         CASE WHEN regexp_full_match(promotionid, '[0-9]+') THEN TRY_CAST(promotionid AS BIGINT) END AS promotion_key
  FROM fsv_promotions
  WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM fsv_promotions)
    AND contains(fsv_type, 'FSS'))
SELECT * FROM ep
