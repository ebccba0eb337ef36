-- Every distinct raw status and its mapped status (exact, case-sensitive after trimming).
SELECT raw_status,
       CASE regexp_replace(raw_status, '^\s+|\s+$', '', 'g')
            WHEN 'livré' THEN 'livré' WHEN 'livre' THEN 'livré' WHEN 'LIVRE' THEN 'livré' WHEN 'DONE' THEN 'livré'
            WHEN 'annulé' THEN 'annulé' WHEN 'annule' THEN 'annulé' WHEN 'KO' THEN 'annulé'
            WHEN 'en_cours' THEN 'en_cours' WHEN 'OK' THEN 'en_cours'
            WHEN 'retourné' THEN 'retourné' WHEN 'retourne' THEN 'retourné'
            ELSE 'inconnu' END AS status
FROM (SELECT DISTINCT status AS raw_status FROM order_rows)
