-- Quantity bought, plain mean unit price and spend per product over a period.
SELECT p.product_id, p.name AS product_name, p.category, p.unit,
       CAST(SUM(i.quantity) AS DECIMAL(28,2)) AS total_quantity_purchased,
       CAST(SUM(i.unit_price) AS DOUBLE) / COUNT(i.unit_price) AS avg_unit_price,
       CAST(SUM(i.total_price) AS DECIMAL(28,2)) AS total_spent
FROM stock_purchases h JOIN stock_purchase_items i ON i.purchase_id = h.purchase_id
JOIN products p ON p.product_id = i.product_id
WHERE h.purchase_date BETWEEN $start AND $end
GROUP BY p.product_id, p.name, p.category, p.unit
ORDER BY total_spent DESC, p.product_id
