-- Days at risk, rows not at risk and person-years per condition and year.
WITH periods AS (
  SELECT * FROM (VALUES (DATE '2001-01-01', DATE '2002-01-01'), (DATE '2002-01-01', DATE '2003-01-01'),
                        (DATE '2003-01-01', DATE '2004-01-01')) p(a, b)
), base AS (
  SELECT INDEX_DATE AS I, END_DATE AS X, SEX, AGE_CATEGORY, REGION, IMD_QUINTILE, COLUMNS('^BD_') FROM cohort
), stacked AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (E FOR Condition IN (COLUMNS('^BD_')))
), flagged AS (
  SELECT Condition, coalesce(SEX, 'null') AS SEX, coalesce(AGE_CATEGORY, 'null') AS AGE_CATEGORY,
    coalesce(REGION, 'null') AS REGION, coalesce(IMD_QUINTILE, 'null') AS IMD_QUINTILE, a AS Date, b,
    coalesce(X >= a AND I < b AND E >= a AND E < b AND E > I, false) AS incident,
    coalesce(X >= a AND I < b AND (E IS NULL OR (E >= a AND E > I)), false) AS at_risk,
    date_diff('day', greatest(I, a), least(X, coalesce(E, b), b)) AS days
  FROM stacked, periods
)
SELECT Condition, Date, coalesce(sum(days) FILTER (WHERE at_risk), 0) AS days_at_risk,
  count(*) FILTER (WHERE NOT at_risk) AS rows_not_at_risk,
  coalesce(sum(days) FILTER (WHERE at_risk), 0) / date_diff('day', Date, b) + 1e-8 * count(*) FILTER (WHERE NOT at_risk) AS Denominator
FROM flagged GROUP BY Condition, Date, b
