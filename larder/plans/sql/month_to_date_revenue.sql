-- Daily line revenue and its running month-to-date total.
WITH d AS (
  SELECT CAST(o.order_date AS DATE) AS day, SUM(i.line_total) AS rev
  FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id GROUP BY 1
)
SELECT day, CAST(rev AS DECIMAL(28,2)) AS day_revenue,
       CAST(SUM(rev) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS DECIMAL(28,2)) AS mtd_revenue
FROM d
