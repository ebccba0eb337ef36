-- uses: clean_orders
-- Most frequent harmonised delivery city per known courier over cleaned orders; ties to the smallest city.
SELECT courier_id, city FROM (
  SELECT courier_id, delivery_city AS city,
         row_number() OVER (PARTITION BY courier_id ORDER BY count(*) DESC, delivery_city) AS rn
  FROM clean_orders WHERE courier_id <> '-1' GROUP BY courier_id, delivery_city
) WHERE rn = 1
