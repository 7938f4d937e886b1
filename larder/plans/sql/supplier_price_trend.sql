-- Monthly quantity-weighted purchase cost per supplier and product, with the change against the previous month bought.
WITH m AS (
  SELECT i.product_id, CAST(date_trunc('month', h.purchase_date) AS DATE) AS month,
         SUM(i.total_price) AS spent, SUM(i.quantity) AS q, COUNT(*) AS lines
  FROM stock_purchase_items i JOIN stock_purchases h ON h.purchase_id = i.purchase_id
  WHERE i.unit_price > 0 GROUP BY 1, 2
), c AS (
  SELECT m.*, p.supplier_id, CAST(m.spent AS DOUBLE) / CAST(m.q AS DOUBLE) AS unit_cost
  FROM m JOIN products p ON p.product_id = m.product_id
), l AS (
  SELECT *, LAG(unit_cost) OVER (PARTITION BY product_id ORDER BY month) AS previous_unit_cost FROM c
)
SELECT supplier_id, product_id, month, lines, CAST(q AS DECIMAL(28,2)) AS quantity, unit_cost, previous_unit_cost,
       CASE WHEN previous_unit_cost > 0 THEN (unit_cost - previous_unit_cost) / previous_unit_cost END AS change
FROM l
