-- One row per patient of extract_b: the latest delivery, unless the latest rows differ.
WITH latest AS (
  SELECT * FROM extract_b
  WHERE RECEIVED_AT = (SELECT max(RECEIVED_AT) FROM extract_b x WHERE x.PATIENT_ID = extract_b.PATIENT_ID)
)
SELECT DISTINCT * FROM latest
WHERE PATIENT_ID IN (SELECT PATIENT_ID FROM (SELECT DISTINCT * FROM latest) GROUP BY PATIENT_ID HAVING count(*) = 1)
