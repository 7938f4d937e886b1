-- Per-day line revenue, distinct orders, items and lines.
SELECT CAST(o.order_date AS DATE) AS day,
       CAST(SUM(i.line_total) AS DECIMAL(28,2)) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(i.quantity) AS DECIMAL(28,2)) AS items,
       COUNT(*) AS lines,
       CAST(SUM(i.line_total) AS DOUBLE) / COUNT(DISTINCT o.order_id) AS avg_order_value
FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
GROUP BY 1
