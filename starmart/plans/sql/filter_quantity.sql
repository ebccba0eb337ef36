-- Lines whose trimmed quantity is a plain number above zero.
WITH q AS (
  SELECT DISTINCT line_no, order_id,
         CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END AS quantity
  FROM order_rows
)
SELECT line_no, order_id, quantity FROM q WHERE quantity > 0
