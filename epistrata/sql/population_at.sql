-- People under follow-up on each prevalence date, both ends inclusive.
SELECT d AS Date, count(*) FILTER (WHERE INDEX_DATE <= d AND END_DATE >= d) AS Denominator
FROM cohort, (VALUES (DATE '2001-07-01'), (DATE '2002-07-01'), (DATE '2003-07-01')) p(d)
GROUP BY d
