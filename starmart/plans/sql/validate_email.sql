-- Each account's email when shaped local@domain.tld, else null.
SELECT customer_id,
       CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN email END AS email
FROM shoppers
