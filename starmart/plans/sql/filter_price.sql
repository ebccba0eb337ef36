-- Lines whose trimmed unit price is a plain number above zero.
WITH p AS (
  SELECT DISTINCT line_no, order_id,
         CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END AS unit_price
  FROM order_rows
)
SELECT line_no, order_id, unit_price FROM p WHERE unit_price > 0
