-- Purchase totals with receipt totals repeated once per joined line.
SELECT COUNT(DISTINCT h.purchase_id) AS total_purchases, COUNT(i.purchase_item_id) AS total_items,
       CAST(SUM(i.quantity) AS DECIMAL(28,2)) AS total_quantity,
       CAST(SUM(h.total_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(SUM(h.total_amount) AS DOUBLE) / COUNT(h.total_amount) AS avg_purchase_amount
FROM stock_purchases h LEFT JOIN stock_purchase_items i ON i.purchase_id = h.purchase_id
WHERE h.purchase_date BETWEEN $start AND $end
