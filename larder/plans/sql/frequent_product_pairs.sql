-- Product pairs that share at least min_orders orders.
WITH b AS (SELECT DISTINCT order_id, product_id FROM sales_items),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM sales_items),
pa AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= $min_orders
)
SELECT p.product_a, p.product_b, p.orders, CAST(p.orders AS DOUBLE) / n.n AS support,
       CAST(p.orders AS DOUBLE) / pa.c AS confidence
FROM p JOIN pa ON pa.product_id = p.product_a, n
