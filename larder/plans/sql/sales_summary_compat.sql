-- Sales totals with the header total repeated once per joined line.
SELECT COUNT(DISTINCT o.order_id) AS total_orders,
       COUNT(*) AS total_items_sold,
       CAST(SUM(i.quantity) AS DECIMAL(28,2)) AS total_quantity,
       CAST(SUM(o.total_amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(o.total_amount) AS DOUBLE) / COUNT(o.total_amount) AS avg_order_value
FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
WHERE CAST(o.order_date AS DATE) BETWEEN $start AND $end
