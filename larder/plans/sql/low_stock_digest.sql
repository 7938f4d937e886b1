-- Low products with severity as of a date.
SELECT $as_of AS as_of, product_id, name, category, unit, quantity, reorder_level,
       CASE WHEN quantity <= 0 THEN 'OUT OF STOCK' ELSE 'LOW STOCK' END AS status
FROM products WHERE quantity <= reorder_level
