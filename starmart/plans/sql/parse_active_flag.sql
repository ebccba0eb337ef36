-- Every distinct raw active text and whether it means true.
SELECT raw_active, coalesce(lower(regexp_replace(raw_active, '^\s+|\s+$', '', 'g')) = 'true', false) AS is_active
FROM (SELECT DISTINCT p.active AS raw_active FROM catalog_feeds, unnest(products) AS u(p))
