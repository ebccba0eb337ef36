-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- Row count of each built dimension (status aside) and of the fact.
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM build_dim_date
UNION ALL SELECT 'dim_product', count(*) FROM build_dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM build_dim_customer
UNION ALL SELECT 'dim_region', count(*) FROM build_dim_region
UNION ALL SELECT 'dim_courier', count(*) FROM build_dim_courier
UNION ALL SELECT 'fact_sales', count(*) FROM build_fact_sales
