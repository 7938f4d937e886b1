-- The ten highest-revenue products over a period.
WITH r AS (
  SELECT i.product_id, SUM(i.quantity) AS q, SUM(i.line_total) AS rev
  FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id
  WHERE CAST(o.order_date AS DATE) BETWEEN $start AND $end
  GROUP BY i.product_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY r.rev DESC, r.product_id) AS INTEGER) AS rank,
       r.product_id, p.name AS product_name,
       CAST(r.q AS DECIMAL(28,2)) AS total_quantity_sold, CAST(r.rev AS DECIMAL(28,2)) AS total_revenue
FROM r JOIN products p ON p.product_id = r.product_id
ORDER BY r.rev DESC, r.product_id
LIMIT 10
