-- Current record per product from the latest feed, labels title-cased, prices filled with exact group medians.
WITH r AS (
  SELECT feed_id, received_at, generate_subscripts(products, 1) AS position, unnest(products) AS p FROM catalog_feeds
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT feed_id, received_at, position, p.product_id AS product_id, p.name AS product_name,
           p.category AS raw_category, p.subcategory AS raw_subcategory, p.brand AS brand, p.supplier AS supplier,
           p.list_price AS list_price, p.origin_country AS origin_country, p.created_date AS created_date, p.active AS active,
           row_number() OVER (PARTITION BY p.product_id ORDER BY received_at DESC, feed_id DESC, position DESC) AS rn
    FROM r) WHERE rn = 1
), lab AS (
  SELECT *,
    CASE WHEN raw_category IS NOT NULL THEN array_to_string(list_transform(
      regexp_extract_all(regexp_replace(raw_category, '^\s+|\s+$', '', 'g'), '\p{L}+|\P{L}+'),
      lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS category,
    CASE WHEN raw_subcategory IS NOT NULL THEN array_to_string(list_transform(
      regexp_extract_all(regexp_replace(raw_subcategory, '^\s+|\s+$', '', 'g'), '\p{L}+|\P{L}+'),
      lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS subcategory
  FROM cur
), sub AS (
  SELECT subcategory, (CAST(quantile_disc(list_price, 0.5) AS DECIMAL(38,12)) - CAST(quantile_disc(-list_price, 0.5) AS DECIMAL(38,12))) / 2 AS m
  FROM lab WHERE list_price IS NOT NULL GROUP BY subcategory
), cat AS (
  SELECT category, (CAST(quantile_disc(list_price, 0.5) AS DECIMAL(38,12)) - CAST(quantile_disc(-list_price, 0.5) AS DECIMAL(38,12))) / 2 AS m
  FROM lab WHERE list_price IS NOT NULL GROUP BY category
)
SELECT l.product_id, l.product_name, l.category, l.subcategory, l.brand, l.supplier,
       CAST(round(coalesce(CAST(l.list_price AS DECIMAL(38,12)), s.m, c.m), 2) AS DECIMAL(10,2)) AS list_price,
       l.origin_country,
       CASE WHEN regexp_full_match(regexp_replace(l.created_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(regexp_replace(l.created_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS created_date,
       coalesce(lower(regexp_replace(l.active, '^\s+|\s+$', '', 'g')) = 'true', false) AS is_active
FROM lab l LEFT JOIN sub s ON l.subcategory = s.subcategory LEFT JOIN cat c ON l.category = c.category
