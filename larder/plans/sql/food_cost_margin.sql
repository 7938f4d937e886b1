WITH receipts AS (
    SELECT i.product_id, i.unit_price, i.quantity,
           sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY p.purchase_date, i.purchase_item_id) AS upto
    FROM stock_purchase_items i JOIN stock_purchases p USING (purchase_id)
    WHERE i.quantity > 0
), issues AS (
    SELECT i.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, i.quantity, i.line_total, i.order_item_id,
           sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY o.order_date, i.order_item_id) AS upto
    FROM sales_items i JOIN sales_orders o USING (order_id)
    WHERE i.quantity > 0
), matched AS (
    SELECT s.order_item_id, sum(least(s.upto, r.upto) - greatest(s.upto - s.quantity, r.upto - r.quantity)) AS units,
           sum((least(s.upto, r.upto) - greatest(s.upto - s.quantity, r.upto - r.quantity)) * r.unit_price) AS cost
    FROM issues s JOIN receipts r
      ON s.product_id = r.product_id AND s.upto - s.quantity < r.upto AND s.upto > r.upto - r.quantity
    GROUP BY s.order_item_id
), months AS (
    SELECT product_id, month, sum(quantity) AS quantity, sum(line_total) AS revenue,
           coalesce(sum(units), 0) AS costed_quantity, round(coalesce(sum(cost), 0), 2) AS food_cost
    FROM issues LEFT JOIN matched USING (order_item_id)
    GROUP BY product_id, month
)
SELECT *, CASE WHEN costed_quantity = quantity THEN revenue - food_cost END AS margin
FROM months
