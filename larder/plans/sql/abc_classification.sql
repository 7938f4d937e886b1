-- ABC class of every sold product by cumulative revenue share.
WITH r AS (SELECT product_id, SUM(line_total) AS rev FROM sales_items GROUP BY product_id),
k AS (
  SELECT product_id, rev, ROW_NUMBER() OVER (ORDER BY rev DESC, product_id) AS rk,
         SUM(rev) OVER (ORDER BY rev DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum,
         SUM(rev) OVER () AS tot
  FROM r
), s AS (
  SELECT *, CASE WHEN tot <> 0 THEN CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) END AS cum_share FROM k
)
SELECT product_id, CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(rk AS BIGINT) AS rank, cum_share,
       CASE WHEN rk = 1 OR cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM s
