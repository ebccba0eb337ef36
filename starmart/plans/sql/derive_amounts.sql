-- Net and VAT-inclusive amounts of lines whose quantity and price pass, rounded half away from zero.
WITH v AS (
  SELECT DISTINCT line_no,
         CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END AS q,
         CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END AS p
  FROM order_rows
), n AS (
  SELECT line_no, CAST(round(q * p, 2) AS DECIMAL(12,2)) AS net_amount FROM v WHERE q > 0 AND p > 0
)
SELECT line_no, net_amount, CAST(round(net_amount * 1.20, 2) AS DECIMAL(12,2)) AS gross_amount FROM n
