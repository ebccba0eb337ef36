-- uses: clean_products
-- Validity window of every cleaned product.
SELECT product_id, DATE '2025-01-31' AS valid_from, DATE '2099-12-31' AS valid_to FROM clean_products
