-- Daily received, sold, net and closing stock per product, closing stock counted back from today.
WITH r AS (
  SELECT i.product_id, h.purchase_date AS day, SUM(i.quantity) AS q
  FROM stock_purchase_items i JOIN stock_purchases h ON h.purchase_id = i.purchase_id GROUP BY 1, 2
), s AS (
  SELECT i.product_id, CAST(o.order_date AS DATE) AS day, SUM(i.quantity) AS q
  FROM sales_items i JOIN sales_orders o ON o.order_id = i.order_id GROUP BY 1, 2
), m AS (
  SELECT COALESCE(r.product_id, s.product_id) AS product_id, COALESCE(r.day, s.day) AS day,
         COALESCE(r.q, 0) AS received, COALESCE(s.q, 0) AS sold
  FROM r FULL OUTER JOIN s ON s.product_id = r.product_id AND s.day = r.day
)
SELECT m.product_id, m.day, CAST(m.received AS DECIMAL(28,2)) AS received, CAST(m.sold AS DECIMAL(28,2)) AS sold,
       CAST(m.received - m.sold AS DECIMAL(28,2)) AS net,
       CAST(p.quantity - COALESCE(SUM(m.received - m.sold) OVER (
           PARTITION BY m.product_id ORDER BY m.day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS DECIMAL(28,2)) AS closing_stock
FROM m JOIN products p ON p.product_id = m.product_id
