-- uses: clean_orders
-- Delivered gross revenue per customer id since the latest order date minus 12 months.
WITH a AS (SELECT max(order_date) AS anchor FROM clean_orders)
SELECT customer_id, CAST(sum(gross_amount) AS DECIMAL(22,2)) AS revenue
FROM clean_orders, a
WHERE status = 'livré' AND order_date >= CAST(anchor - INTERVAL 12 MONTH AS DATE)
GROUP BY customer_id
