-- Every line of one UTC day with order and current product details.
SELECT i.order_item_id, o.order_id, o.order_date, o.total_amount, i.quantity, i.unit_price,
       i.line_total, p.name, p.category, p.unit
FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
WHERE CAST(o.order_date AS DATE) = $day
ORDER BY o.order_date DESC
