-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- Delivered units and revenue per product name, category and brand per quarter, ranked within year, quarter and category.
WITH a AS (
  SELECT d.year, d.quarter, p.product_name, p.category, p.brand, CAST(sum(f.quantity) AS BIGINT) AS units,
         CAST(sum(f.gross_amount) AS DECIMAL(22,2)) AS gross_revenue
  FROM build_fact_sales f JOIN build_dim_date d ON f.date_key = d.date_key JOIN build_dim_product p ON f.product_key = p.product_key
  WHERE f.status_key = 1 GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY year, quarter, category ORDER BY gross_revenue DESC) AS INTEGER) AS rank_in_category FROM a
