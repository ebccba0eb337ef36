-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- Every fact measure by year, administrative region and segment, all statuses.
SELECT d.year, r.admin_region, c.segment, count(*) AS sale_count, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.net_amount) AS DECIMAL(22,2)) AS net_revenue, CAST(sum(f.gross_amount) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(f.shipping_cost) AS DECIMAL(18,2)) AS shipping_cost, avg(CAST(f.delay_days AS DOUBLE)) AS avg_delay_days,
       avg(CAST(f.discount_pct AS DOUBLE)) AS avg_discount_pct
FROM build_fact_sales f JOIN build_dim_date d ON f.date_key = d.date_key JOIN build_dim_region r ON f.region_key = r.region_key
JOIN build_dim_customer c ON f.customer_key = c.customer_key
GROUP BY ALL
