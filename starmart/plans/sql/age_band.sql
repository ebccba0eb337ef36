-- Validated age and its band, closed on the right.
WITH b AS (
  SELECT customer_id,
         CASE WHEN regexp_full_match(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS d
  FROM shoppers
), a AS (
  SELECT customer_id, CAST(floor(date_diff('day', d, DATE '2025-01-31') / 365.0) AS INTEGER) AS raw_age FROM b
), v AS (
  SELECT customer_id, CASE WHEN raw_age BETWEEN 16 AND 100 THEN raw_age END AS age FROM a
)
SELECT customer_id, age,
       CASE WHEN age IS NULL THEN 'inconnu' WHEN age <= 18 THEN '<18' WHEN age <= 25 THEN '18-24'
            WHEN age <= 35 THEN '25-34' WHEN age <= 45 THEN '35-44' WHEN age <= 55 THEN '45-54'
            WHEN age <= 65 THEN '55-64' ELSE '65+' END AS age_band
FROM v
