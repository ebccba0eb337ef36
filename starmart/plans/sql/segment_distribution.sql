-- uses: segment_customers
-- Cleaned customers per tier.
SELECT segment, count(*) AS customer_count FROM segment_customers GROUP BY segment
