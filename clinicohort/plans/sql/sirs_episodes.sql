-- Runs of reading times at which a subject meets two or more signs of systemic inflammation.
WITH readings AS (
  SELECT subject_id, charttime, row_id AS number,
    CASE itemid WHEN 220045 THEN 'heart' WHEN 220210 THEN 'breath' ELSE 'heat' END AS measure,
    CASE itemid WHEN 220045 THEN valuenum > 90 WHEN 220210 THEN valuenum > 20 WHEN 223762 THEN valuenum > 38 OR valuenum < 36
      ELSE valuenum > 100.4 OR valuenum < 96.8 END AS sign
  FROM chartevents WHERE itemid IN (220045, 220210, 223762, 223761) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
  UNION ALL
  SELECT subject_id, charttime, labevent_id, 'cells', valuenum > 12 OR valuenum < 4
  FROM labevents WHERE itemid = 51301 AND valuenum IS NOT NULL AND NOT isnan(valuenum)
),
times AS (SELECT DISTINCT subject_id, charttime FROM readings),
latest AS (
  SELECT t.subject_id, t.charttime, r.measure, arg_max(r.sign, (r.charttime, r.number)) AS sign
  FROM times t JOIN readings r ON r.subject_id = t.subject_id AND r.charttime BETWEEN t.charttime - INTERVAL 24 HOUR AND t.charttime
  GROUP BY ALL
),
signs AS (SELECT subject_id, charttime, count(*) FILTER (sign) AS criteria FROM latest GROUP BY ALL),
marked AS (
  SELECT *, criteria >= 2 AND lag(criteria) OVER w >= 2 AND charttime - lag(charttime) OVER w <= INTERVAL 24 HOUR AS goes_on
  FROM signs WINDOW w AS (PARTITION BY subject_id ORDER BY charttime)
),
numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY subject_id ORDER BY charttime) AS episode FROM marked
),
labels AS (
  SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS has_sepsis
  FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code GROUP BY ALL
)
SELECT subject_id, min(charttime) AS start_time, max(charttime) AS end_time, CAST(max(criteria) AS INTEGER) AS max_criteria, has_sepsis
FROM numbered LEFT JOIN labels USING (subject_id) WHERE criteria >= 2 GROUP BY subject_id, episode, has_sepsis
