-- uses: clean_orders, clean_customers, trailing_revenue
-- Tier of every cleaned customer by trailing revenue (0 without one).
SELECT c.customer_id, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CASE WHEN coalesce(r.revenue, 0) >= 15000 THEN 'Gold' WHEN coalesce(r.revenue, 0) >= 5000 THEN 'Silver' ELSE 'Bronze' END AS segment
FROM clean_customers c LEFT JOIN trailing_revenue r ON c.customer_id = r.customer_id
