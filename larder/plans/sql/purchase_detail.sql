-- Every receipt line of a period with header and current product details.
SELECT i.purchase_item_id, h.purchase_id, h.purchase_date, h.total_amount, h.purchase_type, h.notes,
       p.name AS product_name, p.category, p.unit, i.quantity, i.unit_price, i.total_price
FROM stock_purchases h JOIN stock_purchase_items i ON i.purchase_id = h.purchase_id
JOIN products p ON p.product_id = i.product_id
WHERE h.purchase_date BETWEEN $start AND $end
ORDER BY h.purchase_date DESC, h.purchase_id DESC
