-- Spend per current supplier and month of purchase.
SELECT p.supplier_id, CAST(date_trunc('month', h.purchase_date) AS DATE) AS month,
       CAST(SUM(i.total_price) AS DECIMAL(28,2)) AS spend, CAST(SUM(i.quantity) AS DECIMAL(28,2)) AS quantity,
       COUNT(DISTINCT i.purchase_id) AS purchases, COUNT(DISTINCT i.product_id) AS products
FROM stock_purchase_items i JOIN stock_purchases h ON h.purchase_id = i.purchase_id
JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2
