-- Orders and recorded revenue per UTC day, newest first.
SELECT CAST(order_date AS DATE) AS sale_date, COUNT(DISTINCT order_id) AS orders_count,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS day_revenue
FROM sales_orders
WHERE CAST(order_date AS DATE) BETWEEN $start AND $end
GROUP BY 1 ORDER BY 1 DESC
