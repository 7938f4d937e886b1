-- Purchase totals over a period, each receipt once, receipts without lines included.
WITH h AS (SELECT purchase_id, total_amount FROM stock_purchases WHERE purchase_date BETWEEN $start AND $end),
l AS (SELECT purchase_id, COUNT(*) AS n, SUM(quantity) AS q FROM stock_purchase_items GROUP BY purchase_id)
SELECT COUNT(*) AS total_purchases, CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS total_items,
       CAST(SUM(l.q) AS DECIMAL(28,2)) AS total_quantity,
       CAST(SUM(h.total_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(SUM(h.total_amount) AS DOUBLE) / COUNT(h.total_amount) AS avg_purchase_amount
FROM h LEFT JOIN l ON l.purchase_id = h.purchase_id
