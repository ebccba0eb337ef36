-- uses: clean_orders
-- Cleaned orders dated inside the 2020-2025 calendar, with their date key.
SELECT order_id, CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key
FROM clean_orders WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
