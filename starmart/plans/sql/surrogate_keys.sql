-- uses: clean_customers
-- Customer keys 1..n by signup date, missing dates last, ties by line_no.
SELECT customer_id, CAST(row_number() OVER (ORDER BY (signup_date IS NULL), signup_date, line_no) AS BIGINT) AS customer_key
FROM clean_customers
