-- How the practices of the migration map appear in the two extracts.
WITH m AS (
  SELECT 'p' || CAST(pracid_a AS VARCHAR) AS pa, 'p' || CAST(arg_max(pracid_b, line_no) AS VARCHAR) AS pb
  FROM practice_migrations GROUP BY pracid_a
), e AS (
  SELECT pa, pb, pa IN (SELECT PRACTICE_ID FROM extract_a WHERE PRACTICE_ID IS NOT NULL) AS in_a,
         pb IN (SELECT PRACTICE_ID FROM extract_b WHERE PRACTICE_ID IS NOT NULL) AS in_b FROM m
)
SELECT count(*) FILTER (WHERE in_a) AS n_pracMap_inA, count(DISTINCT pb) FILTER (WHERE in_b) AS n_pracMap_inB,
  count(*) FILTER (WHERE in_a AND in_b) AS n_inA_inB, count(*) FILTER (WHERE in_a AND NOT in_b) AS n_inA_notB,
  count(*) FILTER (WHERE NOT in_a AND in_b) AS n_notA_inB, count(*) FILTER (WHERE NOT in_a AND NOT in_b) AS n_notA_notB
FROM e
