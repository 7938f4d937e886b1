-- Orders dated more than an hour before the latest earlier posting.
WITH w AS (
  SELECT order_id, order_date,
         MAX(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM sales_orders
)
SELECT order_id, order_date, prior_max, CAST(date_diff('second', order_date, prior_max) AS BIGINT) AS lag_seconds
FROM w WHERE date_diff('second', order_date, prior_max) > 3600
