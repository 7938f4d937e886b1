-- Products in stock that expired or expire within the horizon.
SELECT product_id, name, unit, quantity, expiry_date,
       CAST(expiry_date - $as_of AS INTEGER) AS days_left,
       CASE WHEN expiry_date < $as_of THEN 'expired' ELSE 'expiring' END AS status
FROM products
WHERE quantity > 0 AND expiry_date IS NOT NULL AND expiry_date <= $as_of + $days
