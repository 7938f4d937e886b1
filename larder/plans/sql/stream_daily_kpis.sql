-- Per-day line revenue, distinct orders, items and lines over all lines whose order exists.
SELECT CAST(o.order_date AS DATE) AS day,
       CAST(SUM(i.line_total) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(i.quantity) AS DECIMAL(18,2)) AS items,
       COUNT(*) AS lines
FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
GROUP BY 1
