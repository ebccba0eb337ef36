-- uses: clean_orders, build_dim_region
-- Region key of each cleaned order's city, else the unknown city's key, else 1.
SELECT o.order_id, coalesce(r.region_key, (SELECT coalesce(max(CASE WHEN city = 'Non renseignée' THEN region_key END), 1) FROM build_dim_region)) AS region_key
FROM clean_orders o LEFT JOIN (SELECT city, max(region_key) AS region_key FROM build_dim_region GROUP BY city) r ON o.delivery_city = r.city
