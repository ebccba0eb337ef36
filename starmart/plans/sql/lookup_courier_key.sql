-- uses: clean_orders, build_dim_courier
-- Courier key of each cleaned order; a miss stays null.
SELECT o.order_id, c.courier_key FROM clean_orders o
LEFT JOIN (SELECT courier_id, max(courier_key) AS courier_key FROM build_dim_courier GROUP BY courier_id) c ON o.courier_id = c.courier_id
