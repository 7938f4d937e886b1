-- One alert per enabled recipient and low product.
SELECT r.recipient_id, r.email, p.product_id, 'low_stock' AS type,
       'Low stock alert: ' || p.name || ' (' ||
       CASE WHEN CAST(p.quantity AS VARCHAR) LIKE '%.%'
            THEN regexp_replace(regexp_replace(CAST(p.quantity AS VARCHAR), '0+$', ''), '\.$', '')
            ELSE CAST(p.quantity AS VARCHAR) END || ' ' || p.unit || ' left)' AS summary
FROM alert_recipients r JOIN products p ON p.quantity <= p.reorder_level
WHERE r.enabled
