-- uses: clean_products
-- Cleaned products keyed 1..n by first appearance (received_at, feed_id, position), valid from the run date.
WITH r AS (
  SELECT feed_id, received_at, generate_subscripts(products, 1) AS position, unnest(products) AS p FROM catalog_feeds
), first_seen AS (
  SELECT p.product_id AS product_id, min((received_at, feed_id, position)) AS f FROM r GROUP BY p.product_id
)
SELECT CAST(row_number() OVER (ORDER BY f.f) AS BIGINT) AS product_key, c.product_id, c.product_name, c.category,
       c.subcategory, c.brand, c.supplier, c.list_price, c.origin_country, DATE '2025-01-31' AS valid_from,
       DATE '2099-12-31' AS valid_to, c.is_active
FROM clean_products c JOIN first_seen f ON c.product_id = f.product_id
