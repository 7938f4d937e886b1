-- Orders, revenue and items by ISO weekday and UTC hour.
SELECT CAST(isodow(o.order_date) AS INTEGER) AS weekday, CAST(hour(o.order_date) AS INTEGER) AS hour,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(i.line_total) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(i.quantity) AS DECIMAL(28,2)) AS items
FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
GROUP BY 1, 2
