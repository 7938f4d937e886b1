-- Per-product quantity, plain mean unit price and revenue over a period.
SELECT p.product_id, p.name AS product_name, p.category, p.unit,
       CAST(SUM(i.quantity) AS DECIMAL(28,2)) AS total_quantity_sold,
       CAST(SUM(i.unit_price) AS DOUBLE) / COUNT(i.unit_price) AS avg_unit_price,
       CAST(SUM(i.line_total) AS DECIMAL(28,2)) AS total_revenue
FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
WHERE CAST(o.order_date AS DATE) BETWEEN $start AND $end
GROUP BY p.product_id, p.name, p.category, p.unit
ORDER BY total_revenue DESC, p.product_id
