-- uses: clean_orders, clean_customers, trailing_revenue, segment_customers
-- Customer dimension: customers-dictionary city, region, segment, full name, keys by signup, and the unknown member.
WITH c AS (
  SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS name, regexp_replace(city_code, '^\s+|\s+$', '', 'g') AS code FROM cities
), entries AS (
  SELECT unnest([lower(name), upper(name), name, lower(code), upper(code)]) AS alias, name AS city, 0 AS prio,
         CAST(NULL AS BIGINT) AS entry_no, code FROM c
  UNION ALL SELECT alias, city, 1, entry_no, CAST(NULL AS VARCHAR) FROM city_aliases
), dict AS (
  SELECT alias, city FROM (
    SELECT *, row_number() OVER (PARTITION BY alias ORDER BY prio DESC, entry_no DESC NULLS LAST, code DESC NULLS LAST) AS rn
    FROM entries WHERE alias IS NOT NULL) WHERE rn = 1
), region AS (SELECT city, max(admin_region) AS admin_region FROM cities GROUP BY city
), members AS (
  SELECT CAST(row_number() OVER (ORDER BY (k.signup_date IS NULL), k.signup_date, k.line_no) AS BIGINT) AS customer_key,
         k.customer_id,
         regexp_replace(
           array_to_string(list_transform(regexp_extract_all(k.first_name, '\p{L}+|\P{L}+'),
             lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
           || ' ' ||
           array_to_string(list_transform(regexp_extract_all(k.last_name, '\p{L}+|\P{L}+'),
             lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
           '^\s+|\s+$', '', 'g') AS full_name,
         k.age_band, k.gender, coalesce(d.city, 'Non renseignée') AS city,
         coalesce(g.admin_region, 'Non renseignée') AS admin_region, s.segment, k.acquisition_channel,
         DATE '2025-01-31' AS valid_from, DATE '2099-12-31' AS valid_to, true AS is_active,
         k.first_name IS NULL OR k.last_name IS NULL AS no_name
  FROM clean_customers k
  LEFT JOIN dict d ON lower(regexp_replace(k.city, '^\s+|\s+$', '', 'g')) = d.alias
  LEFT JOIN region g ON coalesce(d.city, 'Non renseignée') = g.city
  LEFT JOIN segment_customers s ON k.customer_id = s.customer_id
)
SELECT customer_key, customer_id, CASE WHEN no_name THEN NULL ELSE full_name END AS full_name, age_band, gender, city,
       admin_region, segment, acquisition_channel, valid_from, valid_to, is_active
FROM members
UNION ALL
SELECT 0, 'UNKNOWN', 'Client Inconnu', 'inconnu', NULL, 'Non renseignée', 'Non renseignée', 'Bronze', NULL,
       DATE '2020-01-01', DATE '2099-12-31', true
