-- Catalog rows of all products that patches name.
SELECT * FROM products WHERE product_id IN (SELECT product_id FROM product_patches)
