WITH posted AS (
    SELECT order_id, CAST(order_date AS DATE) AS day, max(CAST(order_date AS DATE)) OVER (ORDER BY order_id) AS posting_day
    FROM sales_orders
), totals AS (
    SELECT order_id, sum(line_total) AS revenue FROM sales_items GROUP BY order_id
)
SELECT day, count(*) FILTER (posting_day = day) AS sent_orders,
       coalesce(sum(revenue) FILTER (posting_day = day), 0) AS sent_revenue,
       count(*) FILTER (posting_day > day) AS late_orders,
       coalesce(sum(revenue) FILTER (posting_day > day), 0) AS late_revenue,
       max(posting_day) FILTER (posting_day > day) AS last_posted
FROM posted JOIN totals USING (order_id)
GROUP BY day
HAVING count(*) FILTER (posting_day > day) > 0
