-- uses: clean_products, build_dim_product, clean_orders
-- Product key of each cleaned order with a known product.
SELECT o.order_id, p.product_key FROM clean_orders o
JOIN (SELECT product_id, max(product_key) AS product_key FROM build_dim_product GROUP BY product_id) p ON o.product_id = p.product_id
