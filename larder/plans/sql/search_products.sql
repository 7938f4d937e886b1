-- First page of twenty of the unfiltered catalog, newest first.
SELECT ROW_NUMBER() OVER (ORDER BY product_id DESC) AS position, *
FROM products ORDER BY product_id DESC LIMIT 20
