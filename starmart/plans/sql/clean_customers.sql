-- Cleaned customers: email merge, gender, age and band at 2025-01-31, email shape, ISO signup.
WITH s AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(signup_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(regexp_replace(signup_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS sd,
    CASE WHEN regexp_full_match(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS bd
  FROM shoppers
), kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))
                                 ORDER BY (sd IS NULL) DESC, sd DESC, line_no DESC) AS rn FROM s) WHERE rn = 1
), a AS (
  SELECT *, CAST(floor(date_diff('day', bd, DATE '2025-01-31') / 365.0) AS INTEGER) AS raw_age FROM kept
), v AS (SELECT *, CASE WHEN raw_age BETWEEN 16 AND 100 THEN raw_age END AS v_age FROM a)
SELECT customer_id, line_no, last_name, first_name,
  CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN email END AS email,
  CASE WHEN v_age IS NOT NULL THEN bd END AS birth_date,
  v_age AS age,
  CASE WHEN v_age IS NULL THEN 'inconnu' WHEN v_age <= 18 THEN '<18' WHEN v_age <= 25 THEN '18-24'
       WHEN v_age <= 35 THEN '25-34' WHEN v_age <= 45 THEN '35-44' WHEN v_age <= 55 THEN '45-54'
       WHEN v_age <= 65 THEN '55-64' ELSE '65+' END AS age_band,
  CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
       WHEN 'm' THEN 'm' WHEN '1' THEN 'm' WHEN 'h' THEN 'm' WHEN 'homme' THEN 'm' WHEN 'male' THEN 'm'
       WHEN 'f' THEN 'f' WHEN '0' THEN 'f' WHEN 'femme' THEN 'f' WHEN 'female' THEN 'f'
       ELSE 'inconnu' END AS gender,
  city, phone, sd AS signup_date, acquisition_channel
FROM v
