-- Products on at least 1 % of all sale lines, with exact line counts.
WITH c AS (SELECT product_id, COUNT(*) AS lines FROM sales_items GROUP BY 1),
t AS (SELECT COUNT(*) AS total FROM sales_items)
SELECT c.product_id, c.lines, CAST(c.lines AS DOUBLE) / t.total AS share
FROM c, t WHERE c.lines >= 0.01 * t.total
