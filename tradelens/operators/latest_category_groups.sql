WITH cg AS (SELECT * FROM category_clusters WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM category_clusters))
SELECT cat, group_cat, ingestion_timestamp FROM cg
