-- Receipts whose recorded total differs from their lines, or without lines.
WITH l AS (SELECT purchase_id, SUM(total_price) AS s, COUNT(*) AS n FROM stock_purchase_items GROUP BY purchase_id)
SELECT h.purchase_id, h.purchase_type, h.total_amount, CAST(COALESCE(l.s, 0) AS DECIMAL(28,2)) AS lines_total,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS line_count
FROM stock_purchases h LEFT JOIN l ON l.purchase_id = h.purchase_id
WHERE h.total_amount <> COALESCE(l.s, 0) OR l.n IS NULL
