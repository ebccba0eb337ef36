-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, build_dim_customer
-- Customer key of each cleaned order, 0 when unknown.
SELECT o.order_id, coalesce(c.customer_key, 0) AS customer_key FROM clean_orders o
LEFT JOIN (SELECT customer_id, max(customer_key) AS customer_key FROM build_dim_customer GROUP BY customer_id) c ON o.customer_id = c.customer_id
