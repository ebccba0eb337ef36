-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- The ten integrity checks over the built fact and dimensions.
SELECT 'check_orphan_dates' AS check_name, count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM build_dim_date) OR date_key IS NULL) AS problem_count FROM build_fact_sales
UNION ALL SELECT 'check_orphan_products', count(*) FILTER (WHERE product_key NOT IN (SELECT product_key FROM build_dim_product) OR product_key IS NULL) FROM build_fact_sales
UNION ALL SELECT 'check_orphan_customers', count(*) FILTER (WHERE customer_key NOT IN (SELECT customer_key FROM build_dim_customer) OR customer_key IS NULL) FROM build_fact_sales
UNION ALL SELECT 'check_orphan_regions', count(*) FILTER (WHERE region_key NOT IN (SELECT region_key FROM build_dim_region) OR region_key IS NULL) FROM build_fact_sales
UNION ALL SELECT 'check_quantities', count(*) FILTER (WHERE quantity <= 0) FROM build_fact_sales
UNION ALL SELECT 'check_amounts', count(*) FILTER (WHERE gross_amount <= 0 OR net_amount <= 0) FROM build_fact_sales
UNION ALL SELECT 'check_statuses', count(*) FILTER (WHERE status_key IS NULL OR status_key NOT IN (1, 2, 3, 4, 5)) FROM build_fact_sales
UNION ALL SELECT 'check_duplicate_products', count(*) FROM (SELECT product_id FROM build_dim_product WHERE is_active GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'check_duplicate_customers', count(*) FROM (SELECT customer_id FROM build_dim_customer WHERE is_active GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'check_vat', count(*) FILTER (WHERE abs(gross_amount - 1.20 * net_amount) > 0.02) FROM build_fact_sales
