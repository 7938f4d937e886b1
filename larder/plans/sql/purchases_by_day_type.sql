-- Receipts and value per day and purchase type, newest day first.
SELECT purchase_date, purchase_type, COUNT(DISTINCT purchase_id) AS purchases_count,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS day_total
FROM stock_purchases WHERE purchase_date BETWEEN $start AND $end
GROUP BY 1, 2 ORDER BY 1 DESC
