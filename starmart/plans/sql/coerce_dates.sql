-- Birth and signup dates of every account, ISO texts only.
SELECT customer_id,
       CASE WHEN regexp_full_match(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS birth_date,
       CASE WHEN regexp_full_match(regexp_replace(signup_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(regexp_replace(signup_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS signup_date
FROM shoppers
