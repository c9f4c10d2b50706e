-- Practices with rows delivered after the data lock of 2008-06-01 00:00 UTC.
WITH r AS (
  SELECT PRACTICE_ID, RECEIVED_AT AS ts FROM extract_a UNION ALL SELECT PRACTICE_ID, RECEIVED_AT FROM extract_b
)
SELECT PRACTICE_ID, count(*) FILTER (WHERE ts > TIMESTAMPTZ '2008-06-01 00:00:00+00') AS n_late, count(*) AS n_rows,
  min(ts) FILTER (WHERE ts > TIMESTAMPTZ '2008-06-01 00:00:00+00') AS first_late,
  max(ts) FILTER (WHERE ts > TIMESTAMPTZ '2008-06-01 00:00:00+00') AS last_late
FROM r GROUP BY PRACTICE_ID HAVING count(*) FILTER (WHERE ts > TIMESTAMPTZ '2008-06-01 00:00:00+00') > 0
