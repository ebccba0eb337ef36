-- Every distinct raw category or subcategory text, trimmed and title-cased by letter runs.
WITH t AS (
  SELECT DISTINCT raw_text FROM (
    SELECT p.category AS raw_text FROM catalog_feeds, unnest(products) AS u(p)
    UNION ALL SELECT p.subcategory FROM catalog_feeds, unnest(products) AS u(p))
)
SELECT raw_text,
       CASE WHEN raw_text IS NOT NULL THEN array_to_string(list_transform(
         regexp_extract_all(regexp_replace(raw_text, '^\s+|\s+$', '', 'g'), '\p{L}+|\P{L}+'),
         lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS title
FROM t
