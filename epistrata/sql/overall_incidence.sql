-- Crude incidence per 100,000 person-years, whole cohort, per condition and year.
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
), totals AS (
  SELECT Condition, Date, b, count(*) FILTER (WHERE incident) AS Numerator,
    coalesce(sum(days) FILTER (WHERE at_risk), 0) AS days_at_risk, count(*) FILTER (WHERE NOT at_risk) AS rows_not_at_risk
  FROM flagged GROUP BY Condition, Date, b
), limits AS (
  -- Exact Poisson limits at alpha = 0.05 for counts 0-9 (chi-square quantiles, halved); Byar's formula from 10.
  SELECT * FROM (VALUES (0, NULL, 3.688879454113936),
    (1, 0.025317807984289842, 5.571643390938899),
    (2, 0.24220927854396473, 7.224687667723961),
    (3, 0.6186721228956005, 8.767273069742327),
    (4, 1.0898653736263255, 10.241588675403698),
    (5, 1.6234863901184227, 11.66833207932267),
    (6, 2.20189425349085, 13.059474022518685),
    (7, 2.814363051519863, 14.422675361702378),
    (8, 3.4538321767484996, 15.763189220193315),
    (9, 4.115373097378328, 17.08480345141917)) t(o, lo, hi)
), limited AS (
  SELECT t.*,
    CASE WHEN Numerator < 10 THEN l.lo
         ELSE Numerator * pow(1 - 1 / (9.0 * Numerator) - 1.959963984540054 / (3 * sqrt(Numerator)), 3) END AS L,
    CASE WHEN Numerator < 10 THEN l.hi
         ELSE (Numerator + 1) * pow(1 - 1 / (9.0 * (Numerator + 1)) + 1.959963984540054 / (3 * sqrt(Numerator + 1)), 3) END AS U
  FROM totals t LEFT JOIN limits l ON l.o = t.Numerator
), rated AS (
  SELECT *, days_at_risk / date_diff('day', Date, b) + 1e-8 * rows_not_at_risk AS Denominator FROM limited
)
SELECT Condition, 'Overall' AS "Group", '' AS Subgroup, Date, Numerator, Denominator,
  CASE WHEN Denominator <> 0 THEN 100000.0 * Numerator / Denominator END AS Incidence,
  CASE WHEN Denominator <> 0 THEN 100000.0 * L / Denominator END AS Lower_CI,
  CASE WHEN Denominator <> 0 THEN 100000.0 * U / Denominator END AS Upper_CI
FROM rated
