-- Patient-days and alert days per text-derived label.
WITH daily AS (
  SELECT * FROM (
    SELECT subject_id, CAST(charttime AS DATE) AS chart_date,
    arg_min(valuenum, CASE WHEN itemid = 225309 AND valuenum IS NOT NULL AND NOT isnan(valuenum) THEN {'t': charttime, 'r': row_id} END) AS sbp,
    arg_min(valuenum, CASE WHEN itemid = 220045 AND valuenum IS NOT NULL AND NOT isnan(valuenum) THEN {'t': charttime, 'r': row_id} END) AS heart_rate,
    arg_min(valuenum, CASE WHEN itemid = 220210 AND valuenum IS NOT NULL AND NOT isnan(valuenum) THEN {'t': charttime, 'r': row_id} END) AS resp_rate,
    arg_min(valuenum, CASE WHEN itemid = 223762 AND valuenum IS NOT NULL AND NOT isnan(valuenum) THEN {'t': charttime, 'r': row_id} END) AS temperature
    FROM chartevents WHERE itemid IN (225309, 220045, 220210, 223762)
    GROUP BY subject_id, CAST(charttime AS DATE)
  ) d WHERE sbp IS NOT NULL OR heart_rate IS NOT NULL OR resp_rate IS NOT NULL OR temperature IS NOT NULL
),
filled AS (
  SELECT subject_id, chart_date,
    coalesce(last_value(sbp IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY chart_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(sbp IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY chart_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS sbp,
    coalesce(last_value(heart_rate IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY chart_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(heart_rate IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY chart_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS heart_rate,
    coalesce(last_value(resp_rate IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY chart_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(resp_rate IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY chart_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS resp_rate,
    coalesce(last_value(temperature IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY chart_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(temperature IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY chart_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS temperature
  FROM daily
),
scored AS (
  SELECT *, CAST(coalesce(CASE WHEN sbp IS NULL THEN NULL WHEN sbp < 71 THEN 3 WHEN sbp <= 80 THEN 2 WHEN sbp <= 100 THEN 1 WHEN sbp <= 199 THEN 0 ELSE 2 END, 0) + coalesce(CASE WHEN heart_rate IS NULL THEN NULL WHEN heart_rate < 41 THEN 2 WHEN heart_rate <= 50 THEN 1 WHEN heart_rate <= 100 THEN 0 WHEN heart_rate <= 110 THEN 1 WHEN heart_rate <= 129 THEN 2 ELSE 3 END, 0) + coalesce(CASE WHEN resp_rate IS NULL THEN NULL WHEN resp_rate < 9 THEN 2 WHEN resp_rate <= 14 THEN 0 WHEN resp_rate <= 20 THEN 1 WHEN resp_rate <= 29 THEN 2 ELSE 3 END, 0) + coalesce(CASE WHEN temperature IS NULL THEN NULL WHEN temperature < 35 THEN 2 WHEN temperature <= 38.4 THEN 0 ELSE 2 END, 0) AS INTEGER) AS score FROM filled
),
labels AS (
  SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS label
  FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code
  GROUP BY d.subject_id
)
SELECT l.label, count(DISTINCT s.subject_id) AS subjects, count(*) AS patient_days,
  count(*) FILTER (WHERE s.score >= 5) AS alert_days
FROM scored s LEFT JOIN labels l ON s.subject_id = l.subject_id
GROUP BY l.label
