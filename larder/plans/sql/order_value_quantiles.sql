-- Exact-rank median, 90th and 99th percentile of order totals per month.
WITH r AS (
  SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month, total_amount,
         ROW_NUMBER() OVER (PARTITION BY date_trunc('month', CAST(order_date AS DATE)) ORDER BY total_amount) AS rk,
         COUNT(*) OVER (PARTITION BY date_trunc('month', CAST(order_date AS DATE))) AS n
  FROM sales_orders
)
SELECT month, MAX(n) AS orders,
       MAX(total_amount) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       MAX(total_amount) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
       MAX(total_amount) FILTER (WHERE rk = CAST(ceil(0.99 * n) AS BIGINT)) AS p99
FROM r GROUP BY month
