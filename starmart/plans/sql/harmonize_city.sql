-- Every distinct raw delivery city and its standard name through the orders dictionary.
WITH c AS (
  SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS name, regexp_replace(city_code, '^\s+|\s+$', '', 'g') AS code FROM cities
), entries AS (
  SELECT unnest([lower(name), lower(code), translate(lower(name), 'èéêâàôîïüû', 'eeeaaoiiuu')]) AS alias,
         name AS city, 0 AS prio, CAST(NULL AS BIGINT) AS entry_no, code FROM c
  UNION ALL
  SELECT alias, city, 1, entry_no, CAST(NULL AS VARCHAR) FROM city_aliases
), dict AS (
  SELECT alias, city FROM (
    SELECT *, row_number() OVER (PARTITION BY alias ORDER BY prio DESC, entry_no DESC NULLS LAST, code DESC NULLS LAST) AS rn
    FROM entries WHERE alias IS NOT NULL) WHERE rn = 1
), raw AS (SELECT DISTINCT delivery_city AS raw_city FROM order_rows)
SELECT r.raw_city, coalesce(d.city, 'Non renseignée') AS city
FROM raw r LEFT JOIN dict d ON lower(regexp_replace(r.raw_city, '^\s+|\s+$', '', 'g')) = d.alias
