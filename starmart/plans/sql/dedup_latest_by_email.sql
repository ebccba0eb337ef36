-- One account per lower-cased, trimmed email: the latest ISO signup date, a missing one first, then the greatest line_no.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_replace(signup_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(regexp_replace(signup_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS sd
  FROM shoppers
)
SELECT * EXCLUDE (sd, rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))
    ORDER BY (sd IS NULL) DESC, sd DESC, line_no DESC) AS rn
  FROM s
) WHERE rn = 1
