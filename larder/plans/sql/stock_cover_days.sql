-- Days of stock left at the average daily quantity of the last 28 days.
WITH s AS (
  SELECT i.product_id, CAST(SUM(i.quantity) AS DOUBLE) / 28 AS a
  FROM sales_items i JOIN sales_orders o ON o.order_id = i.order_id
  WHERE CAST(o.order_date AS DATE) BETWEEN $as_of - 27 AND $as_of GROUP BY 1
)
SELECT p.product_id, p.quantity, COALESCE(s.a, 0.0) AS avg_daily_sold,
       CASE WHEN COALESCE(s.a, 0) <> 0 THEN CAST(p.quantity AS DOUBLE) / s.a END AS cover_days
FROM products p LEFT JOIN s ON s.product_id = p.product_id
