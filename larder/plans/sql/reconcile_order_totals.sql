-- Orders whose recorded total differs from the sum of their lines.
WITH l AS (SELECT order_id, SUM(line_total) AS s, COUNT(*) AS n FROM sales_items GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(COALESCE(l.s, 0) AS DECIMAL(28,2)) AS lines_total,
       CAST(o.total_amount - COALESCE(l.s, 0) AS DECIMAL(28,2)) AS difference,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS line_count
FROM sales_orders o LEFT JOIN l ON l.order_id = o.order_id
WHERE o.total_amount <> COALESCE(l.s, 0)
