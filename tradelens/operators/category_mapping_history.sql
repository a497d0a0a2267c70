SELECT cat, group_cat, min(ingestion_timestamp) AS first_load, max(ingestion_timestamp) AS last_load,
       count(DISTINCT ingestion_timestamp) AS load_count,
       max(ingestion_timestamp) = (SELECT max(ingestion_timestamp) FROM category_clusters) AS is_current
FROM category_clusters GROUP BY cat, group_cat
