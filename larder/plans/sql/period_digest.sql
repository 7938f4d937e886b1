-- Period digest: recorded revenue of orders with lines, their count, average and top ten products.
WITH o AS (
  SELECT o.order_id, o.total_amount FROM sales_orders o
  WHERE CAST(o.order_date AS DATE) BETWEEN $start AND $end
    AND EXISTS (SELECT 1 FROM sales_items i WHERE i.order_id = o.order_id)
), s AS (
  SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS total_revenue, COUNT(*) AS total_orders FROM o
), r AS (
  SELECT i.product_id, SUM(i.quantity) AS q, SUM(i.line_total) AS rev
  FROM sales_items i JOIN o ON o.order_id = i.order_id GROUP BY 1
), t AS (
  SELECT list({'product_id': r.product_id, 'name': p.name, 'total_quantity': CAST(r.q AS DECIMAL(18,2)),
               'total_revenue': CAST(r.rev AS DECIMAL(18,2))} ORDER BY r.rev DESC, r.product_id) AS top
  FROM (SELECT * FROM r JOIN products USING (product_id) ORDER BY rev DESC, product_id LIMIT 10) r
  JOIN products p ON p.product_id = r.product_id
)
SELECT $start AS start_date, $end AS end_date, s.total_revenue, s.total_orders,
       CASE WHEN s.total_orders > 0 THEN CAST(ROUND(s.total_revenue / s.total_orders, 2) AS DECIMAL(18,2))
            ELSE CAST(0 AS DECIMAL(18,2)) END AS avg_order_value,
       COALESCE(t.top, []) AS top_products
FROM s, t
