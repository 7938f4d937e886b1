-- Sales totals over a period, each order with lines counted once.
WITH o AS (
  SELECT order_id, total_amount FROM sales_orders
  WHERE CAST(order_date AS DATE) BETWEEN $start AND $end
), l AS (
  SELECT i.order_id, COUNT(*) AS n, SUM(i.quantity) AS q
  FROM sales_items i JOIN o ON o.order_id = i.order_id GROUP BY i.order_id
)
SELECT COUNT(*) AS total_orders,
       CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS total_items_sold,
       CAST(SUM(l.q) AS DECIMAL(28,2)) AS total_quantity,
       CAST(SUM(o.total_amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(o.total_amount) AS DOUBLE) / COUNT(o.total_amount) AS avg_order_value
FROM o JOIN l ON l.order_id = o.order_id
