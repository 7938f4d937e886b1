-- Revenue, quantity, orders and products per month and normalised category.
SELECT CAST(date_trunc('month', CAST(o.order_date AS DATE)) AS DATE) AS month,
       lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) AS category_key,
       CAST(SUM(i.line_total) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(i.quantity) AS DECIMAL(28,2)) AS quantity,
       COUNT(DISTINCT i.order_id) AS orders,
       COUNT(DISTINCT i.product_id) AS products
FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2
