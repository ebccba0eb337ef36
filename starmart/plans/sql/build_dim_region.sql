-- Geography keyed 1..n by city code, with the constant country.
SELECT CAST(row_number() OVER (ORDER BY city_code) AS BIGINT) AS region_key, city, province, admin_region, geo_zone,
       'Norlande' AS country
FROM cities
