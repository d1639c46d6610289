-- One Celsius temperature per (subject, charttime) with a Celsius or Fahrenheit row.
SELECT subject_id, charttime,
  CASE WHEN f IS NOT NULL THEN (f - 32.0) * 5.0 / 9.0 ELSE c END AS temperature_c
FROM (
  SELECT subject_id, charttime,
    arg_min(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 223762 AND CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END IS NOT NULL THEN row_id END) AS c,
    arg_min(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 223761 AND CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END IS NOT NULL THEN row_id END) AS f
  FROM chartevents WHERE itemid IN (223762, 223761) GROUP BY subject_id, charttime
) t
