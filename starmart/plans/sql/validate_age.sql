-- Age at 2025-01-31 as floor(days / 365); outside 16..100 both age and birth date are null.
WITH b AS (
  SELECT customer_id,
         CASE WHEN regexp_full_match(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS d
  FROM shoppers
), a AS (
  SELECT customer_id, d, CAST(floor(date_diff('day', d, DATE '2025-01-31') / 365.0) AS INTEGER) AS age FROM b
)
SELECT customer_id,
       CASE WHEN age BETWEEN 16 AND 100 THEN d END AS birth_date,
       CASE WHEN age BETWEEN 16 AND 100 THEN age END AS age
FROM a
