-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers, clean_products, build_dim_product, build_dim_customer, build_dim_region, build_dim_courier
-- Cleaned orders inside the 2020-2025 calendar with a known product, resolved to the six keys.
WITH o AS (
  SELECT *, CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key
  FROM clean_orders WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
), fb AS (
  SELECT coalesce(max(CASE WHEN city = 'Non renseignée' THEN region_key END), 1) AS k FROM build_dim_region
), k AS (
  SELECT o.line_no, o.date_key, p.product_key,
         coalesce(c.customer_key, 0) AS customer_key,
         coalesce(r.region_key, (SELECT k FROM fb)) AS region_key,
         l.courier_key,
         CAST(trunc(o.quantity) AS INTEGER) AS quantity, o.net_amount, o.gross_amount,
         CAST(0 AS DECIMAL(8,2)) AS shipping_cost,
         CASE WHEN date_diff('day', o.order_date, o.delivery_date) < 0 THEN 0 ELSE CAST(date_diff('day', o.order_date, o.delivery_date) AS INTEGER) END AS delay_days,
         CAST(0 AS DECIMAL(5,2)) AS discount_pct,
         TIMESTAMP '2025-01-31 02:00:00' AS loaded_at,
         CASE o.status WHEN 'livré' THEN 1 WHEN 'annulé' THEN 2 WHEN 'retourné' THEN 3 WHEN 'en_cours' THEN 4 ELSE 5 END AS status_key
  FROM o
  JOIN (SELECT product_id, max(product_key) AS product_key FROM build_dim_product GROUP BY product_id) p ON o.product_id = p.product_id
  LEFT JOIN (SELECT customer_id, max(customer_key) AS customer_key FROM build_dim_customer GROUP BY customer_id) c ON o.customer_id = c.customer_id
  LEFT JOIN (SELECT city, max(region_key) AS region_key FROM build_dim_region GROUP BY city) r ON o.delivery_city = r.city
  LEFT JOIN (SELECT courier_id, max(courier_key) AS courier_key FROM build_dim_courier GROUP BY courier_id) l ON o.courier_id = l.courier_id
)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS sale_id, date_key, product_key, customer_key, region_key,
       courier_key, quantity, net_amount, gross_amount, shipping_cost, delay_days, discount_pct, loaded_at, status_key
FROM k
