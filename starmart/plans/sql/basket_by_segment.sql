-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- Delivered sales, customers, mean basket and revenue per customer segment.
SELECT c.segment, count(*) AS sale_count, count(DISTINCT f.customer_key) AS customer_count,
       avg(CAST(f.gross_amount AS DOUBLE)) AS avg_basket, CAST(sum(f.gross_amount) AS DECIMAL(22,2)) AS gross_revenue
FROM build_fact_sales f JOIN build_dim_customer c ON f.customer_key = c.customer_key
WHERE f.status_key = 1 GROUP BY ALL
