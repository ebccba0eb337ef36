-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- Delivered revenue, volume, customers and basket by month, season flag, region, zone and category.
SELECT d.year, d.month, d.month_name, d.in_season, r.admin_region, r.geo_zone, p.category,
       CAST(sum(f.gross_amount) AS DECIMAL(22,2)) AS gross_revenue, CAST(sum(f.net_amount) AS DECIMAL(22,2)) AS net_revenue,
       count(DISTINCT f.customer_key) AS active_customers, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(avg(CAST(f.gross_amount AS DOUBLE)) AS DOUBLE) AS avg_basket, count(*) AS order_count
FROM build_fact_sales f
JOIN build_dim_date d ON f.date_key = d.date_key
JOIN build_dim_region r ON f.region_key = r.region_key
JOIN build_dim_product p ON f.product_key = p.product_key
WHERE f.status_key = 1
GROUP BY ALL
