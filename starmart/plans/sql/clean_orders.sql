-- One valid, typed row per order id: last line in file order, then every cleaning rule.
WITH c AS (
  SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS name, regexp_replace(city_code, '^\s+|\s+$', '', 'g') AS code FROM cities
), entries AS (
  SELECT unnest([lower(name), lower(code), translate(lower(name), 'èéêâàôîïüû', 'eeeaaoiiuu')]) AS alias,
         name AS city, 0 AS prio, CAST(NULL AS BIGINT) AS entry_no, code FROM c
  UNION ALL
  SELECT alias, city, 1, entry_no, CAST(NULL AS VARCHAR) FROM city_aliases
), dict AS (
  SELECT alias, city FROM (
    SELECT *, row_number() OVER (PARTITION BY alias ORDER BY prio DESC, entry_no DESC NULLS LAST, code DESC NULLS LAST) AS rn
    FROM entries WHERE alias IS NOT NULL) WHERE rn = 1
), last_line AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) AS rn FROM order_rows) WHERE rn = 1
), t AS (
  SELECT *,
    regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS od, regexp_replace(delivery_date, '^\s+|\s+$', '', 'g') AS dd,
    regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS qt, regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS pt
  FROM last_line
), parsed AS (
  SELECT t.*,
    CAST(CASE
      WHEN regexp_full_match(od, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(od, '%Y-%m-%d')
      WHEN regexp_full_match(od, '\d{1,2}/\d{1,2}/\d{4}') THEN coalesce(try_strptime(od, '%m/%d/%Y'), try_strptime(od, '%d/%m/%Y'))
      WHEN regexp_full_match(od, '[A-Za-z]{3} \d{1,2} \d{4}') THEN coalesce(try_strptime(od, '%b %d %Y'), try_strptime(od, '%B %d %Y'))
      WHEN regexp_full_match(od, '[A-Za-z]+ \d{1,2} \d{4}') THEN try_strptime(od, '%B %d %Y')
      WHEN regexp_full_match(od, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(od, '%Y-%m-%d %H:%M:%S')
    END AS DATE) AS p_order_date,
    CAST(CASE
      WHEN regexp_full_match(dd, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(dd, '%Y-%m-%d')
      WHEN regexp_full_match(dd, '\d{1,2}/\d{1,2}/\d{4}') THEN coalesce(try_strptime(dd, '%m/%d/%Y'), try_strptime(dd, '%d/%m/%Y'))
      WHEN regexp_full_match(dd, '[A-Za-z]{3} \d{1,2} \d{4}') THEN coalesce(try_strptime(dd, '%b %d %Y'), try_strptime(dd, '%B %d %Y'))
      WHEN regexp_full_match(dd, '[A-Za-z]+ \d{1,2} \d{4}') THEN try_strptime(dd, '%B %d %Y')
      WHEN regexp_full_match(dd, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(dd, '%Y-%m-%d %H:%M:%S')
    END AS DATE) AS p_delivery_date,
    CASE WHEN regexp_full_match(qt, '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') THEN TRY_CAST(qt AS DECIMAL(18,6)) END AS p_quantity,
    CASE WHEN regexp_full_match(pt, '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') THEN TRY_CAST(pt AS DECIMAL(18,6)) END AS p_unit_price
  FROM t
), valid AS (
  SELECT * FROM parsed WHERE p_order_date IS NOT NULL AND p_quantity > 0 AND p_unit_price > 0
)
SELECT v.order_id, v.line_no, v.customer_id, v.product_id,
  v.p_order_date AS order_date, v.p_delivery_date AS delivery_date,
  v.p_quantity AS quantity, v.p_unit_price AS unit_price,
  CASE regexp_replace(v.status, '^\s+|\s+$', '', 'g')
    WHEN 'livré' THEN 'livré' WHEN 'livre' THEN 'livré' WHEN 'LIVRE' THEN 'livré' WHEN 'DONE' THEN 'livré'
    WHEN 'annulé' THEN 'annulé' WHEN 'annule' THEN 'annulé' WHEN 'KO' THEN 'annulé'
    WHEN 'en_cours' THEN 'en_cours' WHEN 'OK' THEN 'en_cours'
    WHEN 'retourné' THEN 'retourné' WHEN 'retourne' THEN 'retourné'
    ELSE 'inconnu' END AS status,
  coalesce(d.city, 'Non renseignée') AS delivery_city,
  v.payment_mode,
  CASE WHEN v.courier_id IS NULL OR v.courier_id = '' THEN '-1' ELSE v.courier_id END AS courier_id,
  CAST(round(v.p_quantity * v.p_unit_price, 2) AS DECIMAL(12,2)) AS net_amount,
  CAST(round(CAST(round(v.p_quantity * v.p_unit_price, 2) AS DECIMAL(12,2)) * 1.20, 2) AS DECIMAL(12,2)) AS gross_amount
FROM valid v LEFT JOIN dict d ON lower(regexp_replace(v.delivery_city, '^\s+|\s+$', '', 'g')) = d.alias
