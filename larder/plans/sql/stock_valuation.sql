-- Stock on hand valued at the latest priced purchase line.
WITH c AS (
  SELECT i.product_id, arg_max(i.unit_price, (h.purchase_date, i.purchase_item_id)) AS unit_cost
  FROM stock_purchase_items i JOIN stock_purchases h ON h.purchase_id = i.purchase_id
  WHERE i.unit_price > 0 GROUP BY i.product_id
)
SELECT p.product_id, p.quantity, c.unit_cost, CAST(ROUND(p.quantity * c.unit_cost, 2) AS DECIMAL(28,2)) AS stock_value
FROM products p LEFT JOIN c ON c.product_id = p.product_id
WHERE p.quantity > 0
