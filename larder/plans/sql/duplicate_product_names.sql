-- Name keys held by two or more products.
SELECT lower(regexp_replace(name, '\s+$', '')) AS name_key, COUNT(*) AS product_count,
       list_sort(list(product_id)) AS product_ids,
       list_sort(list(DISTINCT lower(regexp_replace(unit, '^\s+|\s+$', '', 'g')))) AS units
FROM products GROUP BY 1 HAVING COUNT(*) >= 2
