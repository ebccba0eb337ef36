-- Display name from title-cased first and last names.
SELECT customer_id,
       CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL THEN regexp_replace(
         array_to_string(list_transform(regexp_extract_all(first_name, '\p{L}+|\P{L}+'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
         || ' ' ||
         array_to_string(list_transform(regexp_extract_all(last_name, '\p{L}+|\P{L}+'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
         '^\s+|\s+$', '', 'g') END AS full_name
FROM shoppers
