-- uses: clean_orders
-- Administrative region of every harmonised delivery city.
SELECT d.city, coalesce(g.admin_region, 'Non renseignée') AS admin_region
FROM (SELECT DISTINCT delivery_city AS city FROM clean_orders) d
LEFT JOIN (SELECT city, max(admin_region) AS admin_region FROM cities GROUP BY city) g ON d.city = g.city
