-- Each case-blind name key with the lowest product id holding it.
SELECT lower(regexp_replace(name, '\s+$', '')) AS name_key, MIN(product_id) AS product_id, COUNT(*) AS product_count
FROM products GROUP BY 1
