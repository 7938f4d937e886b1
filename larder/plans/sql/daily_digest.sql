-- Daily digest for one UTC day: line revenue, orders, items, lines and low-stock count.
WITH l AS (
  SELECT i.* FROM sales_items i JOIN sales_orders o ON o.order_id = i.order_id
  WHERE CAST(o.order_date AS DATE) = $day
)
SELECT $day AS report_day, strftime($day, '%A, %-d %B %Y') AS date_label,
       CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(18,2)) AS total_items,
       COUNT(*) AS line_count,
       (SELECT COUNT(*) FROM products WHERE quantity <= reorder_level) AS low_stock_count
FROM l
