-- Every distinct order or delivery date text and the date it denotes.
WITH t AS (
  SELECT DISTINCT raw_text FROM (SELECT order_date AS raw_text FROM order_rows UNION ALL SELECT delivery_date FROM order_rows)
), s AS (SELECT raw_text, regexp_replace(raw_text, '^\s+|\s+$', '', 'g') AS x FROM t)
SELECT raw_text,
       CAST(CASE
         WHEN regexp_full_match(x, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(x, '%Y-%m-%d')
         WHEN regexp_full_match(x, '\d{1,2}/\d{1,2}/\d{4}') THEN coalesce(try_strptime(x, '%m/%d/%Y'), try_strptime(x, '%d/%m/%Y'))
         WHEN regexp_full_match(x, '[A-Za-z]{3} \d{1,2} \d{4}') THEN coalesce(try_strptime(x, '%b %d %Y'), try_strptime(x, '%B %d %Y'))
         WHEN regexp_full_match(x, '[A-Za-z]+ \d{1,2} \d{4}') THEN try_strptime(x, '%B %d %Y')
         WHEN regexp_full_match(x, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(x, '%Y-%m-%d %H:%M:%S')
       END AS DATE) AS parsed_date
FROM s
