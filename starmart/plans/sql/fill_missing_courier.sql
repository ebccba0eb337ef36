-- Courier id per distinct line, null and empty ids replaced by -1.
SELECT DISTINCT line_no, CASE WHEN courier_id IS NULL OR courier_id = '' THEN '-1' ELSE courier_id END AS courier_id
FROM order_rows
