WITH items AS (
  SELECT DISTINCT order_id, item_id FROM order_lines
  WHERE is_net_order = 1 AND create_datetime >= '2015-01-01' AND create_datetime < '2021-09-22'
    AND regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
n AS (SELECT item_id, count(*) AS orders FROM items GROUP BY item_id),
together AS (
  SELECT a.item_id, b.item_id AS companion_id, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY 1, 2)
SELECT t.item_id,
       CAST(row_number() OVER (PARTITION BY t.item_id ORDER BY orders_together DESC, c.orders, companion_id) AS INTEGER) AS rank,
       companion_id, orders_together, i.orders AS item_orders, c.orders AS companion_orders,
       orders_together * (SELECT count(DISTINCT order_id) FROM items) / (i.orders * c.orders) AS lift
FROM together t JOIN n i ON i.item_id = t.item_id JOIN n c ON c.item_id = companion_id
QUALIFY rank <= 10
