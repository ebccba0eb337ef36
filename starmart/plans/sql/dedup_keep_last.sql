-- The line with the greatest line_no per order id, all columns unchanged.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) AS rn FROM order_rows
) WHERE rn = 1
