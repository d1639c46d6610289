-- Per warning threshold: septic patients warned by their first labelled hour, median lead, and false alarms.
WITH hv AS (
  SELECT Patient_ID, Hour, SepsisLabel,
    CASE WHEN isnan(SBP) THEN NULL ELSE SBP END AS SBP, CASE WHEN isnan(HR) THEN NULL ELSE HR END AS HR,
    CASE WHEN isnan(Resp) THEN NULL ELSE Resp END AS Resp, CASE WHEN isnan(Temp) THEN NULL ELSE Temp END AS Temp
  FROM hourly_vitals
),
pts AS (
  SELECT Patient_ID, Hour, SepsisLabel,
    CAST(CASE WHEN SBP IS NULL THEN NULL WHEN SBP < 71 THEN 3 WHEN SBP <= 80 THEN 2 WHEN SBP <= 100 THEN 1 WHEN SBP <= 199 THEN 0 ELSE 2 END AS INTEGER) AS sbp_points, CAST(CASE WHEN HR IS NULL THEN NULL WHEN HR < 41 THEN 2 WHEN HR <= 50 THEN 1 WHEN HR <= 100 THEN 0 WHEN HR <= 110 THEN 1 WHEN HR <= 129 THEN 2 ELSE 3 END AS INTEGER) AS hr_points, CAST(CASE WHEN Resp IS NULL THEN NULL WHEN Resp < 9 THEN 2 WHEN Resp <= 14 THEN 0 WHEN Resp <= 20 THEN 1 WHEN Resp <= 29 THEN 2 ELSE 3 END AS INTEGER) AS resp_points, CAST(CASE WHEN Temp IS NULL THEN NULL WHEN Temp < 35 THEN 2 WHEN Temp <= 38.4 THEN 0 ELSE 2 END AS INTEGER) AS temp_points
  FROM hv
),
scores AS (
  SELECT *, CAST(coalesce(sbp_points, 0) + coalesce(hr_points, 0) + coalesce(resp_points, 0) + coalesce(temp_points, 0) AS INTEGER) AS score FROM pts
),
hours AS (SELECT Patient_ID, Hour, max(score) AS score, max(SepsisLabel) AS septic FROM scores GROUP BY ALL),
marks AS (SELECT Patient_ID, min(Hour) FILTER (septic = 1) AS mark FROM hours GROUP BY ALL),
alarms AS (
  SELECT threshold, Patient_ID, mark, count(*) AS n, count(*) FILTER (score >= threshold) AS loud, min(Hour) FILTER (score >= threshold) AS first_alarm
  FROM hours JOIN marks USING (Patient_ID), range(1, 12) t(threshold) GROUP BY ALL
)
SELECT CAST(threshold AS INTEGER) AS threshold, count(mark) AS septic_patients,
  count(*) FILTER (first_alarm <= mark) AS warned_patients,
  CAST(median(mark - first_alarm) FILTER (first_alarm <= mark) AS DOUBLE) AS median_lead_hours,
  count(*) FILTER (mark IS NULL) AS other_patients,
  count(first_alarm) FILTER (mark IS NULL) AS false_alarm_patients,
  sum(loud) FILTER (mark IS NULL) / sum(n) FILTER (mark IS NULL) AS false_alarm_share
FROM alarms GROUP BY threshold
