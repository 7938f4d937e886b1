-- The ten newest products with a Low/Good status.
SELECT product_id, name, quantity, unit,
       CASE WHEN quantity <= reorder_level THEN 'Low' ELSE 'Good' END AS status
FROM products ORDER BY product_id DESC LIMIT 10
