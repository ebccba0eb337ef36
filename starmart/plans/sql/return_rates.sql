-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- Sales by status and the shares returned and cancelled, by quarter, category and delivery region.
SELECT *, CAST(round(returned * 100::DECIMAL(20,0) / nullif(delivered + returned, 0), 2) AS DECIMAL(5,2)) AS return_pct,
       CAST(round(cancelled * 100::DECIMAL(20,0) / nullif(delivered + returned + cancelled, 0), 2) AS DECIMAL(5,2)) AS cancel_pct
FROM (SELECT d.year, d.quarter, p.category, r.admin_region,
             count(*) FILTER (status_key = 1) AS delivered, count(*) FILTER (status_key = 3) AS returned, count(*) FILTER (status_key = 2) AS cancelled,
             count(*) FILTER (status_key = 4) AS in_progress, count(*) FILTER (status_key = 5) AS unknown,
             CAST(coalesce(sum(gross_amount) FILTER (status_key = 3), 0) AS DECIMAL(22,2)) AS returned_revenue
      FROM build_fact_sales f JOIN build_dim_date d ON f.date_key = d.date_key JOIN build_dim_product p ON f.product_key = p.product_key
      JOIN build_dim_region r ON f.region_key = r.region_key
      GROUP BY ALL)
