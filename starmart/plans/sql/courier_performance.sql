-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- Deliveries, mean delay, late deliveries and late share per courier and month (delivered or returned, dated).
WITH a AS (
  SELECT c.courier_name, c.coverage_zone, d.year, d.month, count(*) AS deliveries,
         avg(CAST(f.delay_days AS DOUBLE)) AS avg_delay_days, count(*) FILTER (WHERE f.delay_days > 3) AS late_deliveries
  FROM build_fact_sales f JOIN build_dim_courier c ON f.courier_key = c.courier_key JOIN build_dim_date d ON f.date_key = d.date_key
  WHERE f.status_key IN (1, 3) AND f.delay_days IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(round(CAST(late_deliveries AS DECIMAL(20,0)) * 100 / CAST(deliveries AS DECIMAL(20,0)), 2) AS DECIMAL(5,2)) AS late_pct FROM a
