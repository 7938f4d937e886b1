-- The five best-selling products of each normalised category.
WITH r AS (SELECT product_id, SUM(line_total) AS rev FROM sales_items GROUP BY product_id),
k AS (
  SELECT lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) AS category_key, r.product_id, p.name, r.rev,
         ROW_NUMBER() OVER (PARTITION BY lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) ORDER BY r.rev DESC, r.product_id) AS rk
  FROM r JOIN products p ON p.product_id = r.product_id
)
SELECT category_key, CAST(rk AS INTEGER) AS rank, product_id, name, CAST(rev AS DECIMAL(28,2)) AS revenue
FROM k WHERE rk <= 5
