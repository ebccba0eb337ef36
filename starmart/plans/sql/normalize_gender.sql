-- Every distinct raw gender encoding and its code.
SELECT raw_gender,
       CASE lower(regexp_replace(raw_gender, '^\s+|\s+$', '', 'g'))
            WHEN 'm' THEN 'm' WHEN '1' THEN 'm' WHEN 'h' THEN 'm' WHEN 'homme' THEN 'm' WHEN 'male' THEN 'm'
            WHEN 'f' THEN 'f' WHEN '0' THEN 'f' WHEN 'femme' THEN 'f' WHEN 'female' THEN 'f'
            ELSE 'inconnu' END AS gender
FROM (SELECT DISTINCT gender AS raw_gender FROM shoppers)
