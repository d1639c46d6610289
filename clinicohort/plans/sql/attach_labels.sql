-- Labelled vitals panel: units dropped, Fahrenheit folded into Celsius, text label attached.
WITH labels AS (
  SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS has_sepsis
  FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code
  GROUP BY d.subject_id
),
panel AS (
  SELECT * FROM (
SELECT subject_id, charttime,
  arg_min(value, CASE WHEN itemid = 220045 AND value IS NOT NULL THEN row_id END) AS heart_rate,
  arg_min(valueuom, CASE WHEN itemid = 220045 AND valueuom IS NOT NULL THEN row_id END) AS heart_rate_valueuom,
  arg_min(value, CASE WHEN itemid = 220210 AND value IS NOT NULL THEN row_id END) AS respiratory_rate,
  arg_min(valueuom, CASE WHEN itemid = 220210 AND valueuom IS NOT NULL THEN row_id END) AS respiratory_rate_valueuom,
  arg_min(value, CASE WHEN itemid = 223762 AND value IS NOT NULL THEN row_id END) AS temperature_celsius,
  arg_min(valueuom, CASE WHEN itemid = 223762 AND valueuom IS NOT NULL THEN row_id END) AS temperature_celsius_valueuom,
  arg_min(value, CASE WHEN itemid = 223761 AND value IS NOT NULL THEN row_id END) AS temperature_fahrenheit,
  arg_min(valueuom, CASE WHEN itemid = 223761 AND valueuom IS NOT NULL THEN row_id END) AS temperature_fahrenheit_valueuom,
  arg_min(value, CASE WHEN itemid = 225651 AND value IS NOT NULL THEN row_id END) AS direct_bilirubin,
  arg_min(valueuom, CASE WHEN itemid = 225651 AND valueuom IS NOT NULL THEN row_id END) AS direct_bilirubin_valueuom
FROM chartevents WHERE itemid IN (220045, 220210, 223762, 223761, 225651)
GROUP BY subject_id, charttime
  ) p WHERE heart_rate IS NOT NULL OR heart_rate_valueuom IS NOT NULL OR respiratory_rate IS NOT NULL OR respiratory_rate_valueuom IS NOT NULL OR temperature_celsius IS NOT NULL OR temperature_celsius_valueuom IS NOT NULL OR temperature_fahrenheit IS NOT NULL OR temperature_fahrenheit_valueuom IS NOT NULL OR direct_bilirubin IS NOT NULL OR direct_bilirubin_valueuom IS NOT NULL
)
SELECT p.subject_id, p.charttime, p.heart_rate, p.respiratory_rate,
  CASE WHEN TRY_CAST(trim(p.temperature_fahrenheit) AS DOUBLE) IS NOT NULL
       THEN (TRY_CAST(trim(p.temperature_fahrenheit) AS DOUBLE) - 32.0) * 5.0 / 9.0
       ELSE TRY_CAST(trim(p.temperature_celsius) AS DOUBLE) END AS temperature_celsius,
  p.direct_bilirubin, l.has_sepsis
FROM panel p LEFT JOIN labels l ON p.subject_id = l.subject_id
