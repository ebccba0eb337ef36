-- Both city dictionaries: derived variants plus manual aliases, manual entries winning.
WITH c AS (
  SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS name, regexp_replace(city_code, '^\s+|\s+$', '', 'g') AS code FROM cities
), derived AS (
  SELECT 'orders' AS dictionary, unnest([lower(name), lower(code), translate(lower(name), 'èéêâàôîïüû', 'eeeaaoiiuu')]) AS alias,
         name AS city, 0 AS prio, CAST(NULL AS BIGINT) AS entry_no, code FROM c
  UNION ALL
  SELECT 'customers', unnest([lower(name), upper(name), name, lower(code), upper(code)]), name, 0, CAST(NULL AS BIGINT), code FROM c
), manual AS (
  SELECT d.dictionary, alias, city, 1 AS prio, entry_no, CAST(NULL AS VARCHAR) AS code
  FROM city_aliases, (VALUES ('orders'), ('customers')) AS d(dictionary)
), entries AS (SELECT * FROM derived UNION ALL SELECT * FROM manual)
SELECT dictionary, alias, city FROM (
  SELECT *, row_number() OVER (PARTITION BY dictionary, alias ORDER BY prio DESC, entry_no DESC NULLS LAST, code DESC NULLS LAST) AS rn
  FROM entries WHERE alias IS NOT NULL
) WHERE rn = 1
