-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier, build_dim_date, build_fact_sales
-- Customers of each acquisition channel and first month of purchase who buy in later months.
SELECT acquisition_channel, cohort_month, months_after, cohort_size, active_customers, gross_revenue, active_customers / cohort_size AS retention
FROM (SELECT acquisition_channel, cohort_month, datediff('month', cohort_month, month) AS months_after, any_value(cohort_size) AS cohort_size,
             count(DISTINCT customer_key) AS active_customers, CAST(sum(gross_amount) AS DECIMAL(22,2)) AS gross_revenue
      FROM (SELECT *, count(DISTINCT customer_key) OVER (PARTITION BY acquisition_channel, cohort_month) AS cohort_size
            FROM (SELECT f.customer_key, c.acquisition_channel, f.gross_amount, CAST(date_trunc('month', strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
                         min(CAST(date_trunc('month', strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS DATE)) OVER (PARTITION BY f.customer_key) AS cohort_month
                  FROM build_fact_sales f JOIN build_dim_customer c ON f.customer_key = c.customer_key
                  WHERE f.status_key = 1 AND f.customer_key <> 0))
      GROUP BY ALL)
