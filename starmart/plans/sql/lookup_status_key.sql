-- uses: clean_orders
-- Status key 1-5 of each cleaned order.
SELECT order_id, CASE status WHEN 'livré' THEN 1 WHEN 'annulé' THEN 2 WHEN 'retourné' THEN 3 WHEN 'en_cours' THEN 4 ELSE 5 END AS status_key
FROM clean_orders
