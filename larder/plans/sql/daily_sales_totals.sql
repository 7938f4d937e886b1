-- Number of sale lines and revenue of one UTC day, as one row even without sales.
SELECT CAST($day AS DATE) AS sale_date, COUNT(*) AS total_items,
       CAST(COALESCE(SUM(i.line_total), 0) AS DECIMAL(28, 2)) AS total_revenue
FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
WHERE CAST(o.order_date AS DATE) = $day
