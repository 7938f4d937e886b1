-- Quantity received and sold per product over a period.
WITH b AS (
  SELECT i.product_id, SUM(i.quantity) AS q FROM stock_purchase_items i
  JOIN stock_purchases h ON h.purchase_id = i.purchase_id
  WHERE h.purchase_date BETWEEN $start AND $end GROUP BY 1
), s AS (
  SELECT i.product_id, SUM(i.quantity) AS q FROM sales_items i
  JOIN sales_orders o ON o.order_id = i.order_id
  WHERE CAST(o.order_date AS DATE) BETWEEN $start AND $end GROUP BY 1
)
SELECT COALESCE(b.product_id, s.product_id) AS product_id,
       CAST(COALESCE(b.q, 0) AS DECIMAL(28,2)) AS purchased, CAST(COALESCE(s.q, 0) AS DECIMAL(28,2)) AS sold,
       CAST(COALESCE(b.q, 0) - COALESCE(s.q, 0) AS DECIMAL(28,2)) AS net
FROM b FULL OUTER JOIN s ON s.product_id = b.product_id
