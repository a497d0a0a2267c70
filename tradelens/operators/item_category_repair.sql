WITH cc AS (
  SELECT DISTINCT cat, lower(regexp_replace(cat, '^\s+|\s+$', '', 'g')) AS k FROM category_clusters
  WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM category_clusters)),
alike AS (SELECT k, min(cat) AS cat FROM cc GROUP BY k),
lines AS (
  SELECT l.item_id, e.cat IS NOT NULL AS is_exact, coalesce(e.cat, s.cat) AS cat
  FROM order_lines l LEFT JOIN cc e ON e.cat = l.level1_category
  LEFT JOIN alike s ON s.k = lower(regexp_replace(l.level1_category, '^\s+|\s+$', '', 'g'))),
votes AS (SELECT item_id, cat, count(*) AS n FROM lines WHERE cat IS NOT NULL GROUP BY 1, 2),
best AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, cat) = 1)
SELECT l.item_id, b.cat AS category, count(*) AS lines, coalesce(b.n, 0) AS supporting_lines,
       CASE WHEN b.cat IS NULL THEN 0 ELSE count(*) FILTER (NOT is_exact) END AS repaired_lines
FROM lines l LEFT JOIN best b ON b.item_id = l.item_id GROUP BY l.item_id, b.cat, b.n
