WITH receipts AS (
    SELECT i.product_id, i.purchase_item_id, p.purchase_date, i.quantity, i.unit_price,
           sum(i.quantity) OVER (PARTITION BY i.product_id
                                 ORDER BY p.purchase_date DESC, i.purchase_item_id DESC) - i.quantity AS later
    FROM stock_purchase_items i JOIN stock_purchases p USING (purchase_id)
    WHERE i.quantity > 0
), given AS (
    SELECT r.product_id, r.purchase_item_id, r.purchase_date, least(r.quantity, s.quantity - r.later) AS remaining, r.unit_price
    FROM receipts r JOIN products s USING (product_id)
    WHERE s.quantity > r.later
), uncovered AS (
    SELECT s.product_id, s.quantity - coalesce((SELECT sum(g.remaining) FROM given g WHERE g.product_id = s.product_id), 0) AS missing
    FROM products s WHERE s.quantity > 0
)
SELECT *, round(remaining * unit_price, 2) AS value FROM given
UNION ALL
SELECT product_id, NULL, NULL, missing, NULL, NULL FROM uncovered WHERE missing > 0
