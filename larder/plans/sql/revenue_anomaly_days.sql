-- Days with line revenue more than three standard deviations from the previous 28 days.
WITH d AS (
  SELECT CAST(o.order_date AS DATE) AS day, SUM(i.line_total) AS rev
  FROM sales_orders o JOIN sales_items i ON i.order_id = o.order_id GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
), s AS (
  SELECT cal.day, COALESCE(CAST(d.rev AS DOUBLE), 0.0) AS revenue FROM cal LEFT JOIN d ON d.day = cal.day
), w AS (
  SELECT day, revenue,
         COUNT(*) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS n,
         AVG(revenue) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean,
         STDDEV_POP(revenue) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd
  FROM s
)
SELECT day, revenue, mean, sd, (revenue - mean) / sd AS z
FROM w WHERE n = 28 AND sd > 0 AND abs((revenue - mean) / sd) > 3
