-- Value-text panel of the chosen items with the text-derived label.
WITH labels AS (
  SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS has_sepsis
  FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code
  GROUP BY d.subject_id
)
SELECT p.subject_id, p.charttime, p.heart_rate, p.respiratory_rate, p.temperature_celsius, p.temperature_fahrenheit, p.direct_bilirubin, l.has_sepsis
FROM (SELECT subject_id, charttime,
  arg_min(value, CASE WHEN itemid = 220045 AND value IS NOT NULL THEN row_id END) AS heart_rate,
  arg_min(value, CASE WHEN itemid = 220210 AND value IS NOT NULL THEN row_id END) AS respiratory_rate,
  arg_min(value, CASE WHEN itemid = 223762 AND value IS NOT NULL THEN row_id END) AS temperature_celsius,
  arg_min(value, CASE WHEN itemid = 223761 AND value IS NOT NULL THEN row_id END) AS temperature_fahrenheit,
  arg_min(value, CASE WHEN itemid = 225651 AND value IS NOT NULL THEN row_id END) AS direct_bilirubin
FROM chartevents WHERE itemid IN (220045, 220210, 223762, 223761, 225651)
GROUP BY subject_id, charttime) p LEFT JOIN labels l ON p.subject_id = l.subject_id
WHERE p.heart_rate IS NOT NULL OR p.respiratory_rate IS NOT NULL OR p.temperature_celsius IS NOT NULL OR p.temperature_fahrenheit IS NOT NULL OR p.direct_bilirubin IS NOT NULL
