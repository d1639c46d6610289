-- Every hour of every intensive-care stay with the latest reading of each item in that hour.
WITH stays AS (SELECT subject_id, stay_id, min(charttime) AS a, max(charttime) AS b FROM chartevents GROUP BY ALL),
readings AS (
  SELECT subject_id, stay_id, a, charttime, row_id AS number, itemid,
    CASE WHEN itemid = 223761 THEN (valuenum - 32) * 5 / 9 ELSE valuenum END AS v
  FROM chartevents JOIN stays USING (subject_id, stay_id)
  WHERE itemid IN (220045, 229101, 223762, 225309, 229104, 229103, 220210, 223761) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
  UNION ALL
  SELECT l.subject_id, stay_id, a, charttime, labevent_id, itemid, valuenum
  FROM labevents l JOIN stays s ON s.subject_id = l.subject_id AND charttime BETWEEN a AND b
  WHERE itemid IN (50878, 50885, 50912, 50813, 51221, 51222, 51301, 51265) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
),
hours AS (
  SELECT subject_id, stay_id, CAST(floor(epoch(charttime - a) / 3600) AS INTEGER) AS hour,
    arg_max(v, (charttime, number)) FILTER (itemid = 220045) AS HR,
    arg_max(v, (charttime, number)) FILTER (itemid = 229101) AS O2Sat,
    arg_max(v, (charttime, number)) FILTER (itemid IN (223762, 223761)) AS Temp,
    arg_max(v, (charttime, number)) FILTER (itemid = 225309) AS SBP,
    arg_max(v, (charttime, number)) FILTER (itemid = 229104) AS MAP,
    arg_max(v, (charttime, number)) FILTER (itemid = 229103) AS DBP,
    arg_max(v, (charttime, number)) FILTER (itemid = 220210) AS Resp,
    arg_max(v, (charttime, number)) FILTER (itemid = 50878) AS AST,
    arg_max(v, (charttime, number)) FILTER (itemid = 50885) AS Bilirubin_total,
    arg_max(v, (charttime, number)) FILTER (itemid = 50912) AS Creatinine,
    arg_max(v, (charttime, number)) FILTER (itemid = 50813) AS Lactate,
    arg_max(v, (charttime, number)) FILTER (itemid = 51221) AS Hct,
    arg_max(v, (charttime, number)) FILTER (itemid = 51222) AS Hgb,
    arg_max(v, (charttime, number)) FILTER (itemid = 51301) AS WBC,
    arg_max(v, (charttime, number)) FILTER (itemid = 51265) AS Platelets
  FROM readings GROUP BY ALL
),
grid AS (SELECT subject_id, stay_id, CAST(unnest(range(CAST(floor(epoch(b - a) / 3600) AS BIGINT) + 1)) AS INTEGER) AS hour FROM stays),
labels AS (
  SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS has_sepsis
  FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code GROUP BY ALL
)
SELECT subject_id, stay_id, hour, HR, O2Sat, Temp, SBP, MAP, DBP, Resp, AST, Bilirubin_total, Creatinine, Lactate, Hct, Hgb, WBC, Platelets, has_sepsis
FROM grid LEFT JOIN hours USING (subject_id, stay_id, hour) LEFT JOIN labels USING (subject_id)
