-- uses: clean_orders
-- Couriers of cleaned orders keyed by id, with their most frequent delivery city as zone.
WITH z AS (
  SELECT courier_id, delivery_city AS city,
         row_number() OVER (PARTITION BY courier_id ORDER BY count(*) DESC, delivery_city) AS rn
  FROM clean_orders GROUP BY courier_id, delivery_city
)
SELECT CAST(row_number() OVER (ORDER BY courier_id) AS BIGINT) AS courier_key, courier_id,
       CASE WHEN courier_id = '-1' THEN 'Livreur Inconnu' ELSE 'Livreur ' || courier_id END AS courier_name,
       'Inconnu' AS transport_type,
       CASE WHEN courier_id = '-1' THEN 'Inconnue' ELSE city END AS coverage_zone
FROM z WHERE rn = 1
