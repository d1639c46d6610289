-- First value of every panel variable per patient, septic patients against all others.
WITH cells AS (
  SELECT Patient_ID, Hour, variable, value FROM hourly_vitals
  UNPIVOT INCLUDE NULLS (value FOR variable IN (HR, O2Sat, Temp, SBP, MAP, DBP, Resp, EtCO2, BaseExcess, HCO3, FiO2, pH, PaCO2, SaO2, AST, BUN, Alkalinephos, Calcium, Chloride, Creatinine, Bilirubin_direct, Glucose, Lactate, Magnesium, Phosphate, Potassium, Bilirubin_total, TroponinI, Hct, Hgb, PTT, WBC, Fibrinogen, Platelets, Age, Gender, Unit1, Unit2, HospAdmTime, ICULOS))
),
patients AS (SELECT Patient_ID, coalesce(max(SepsisLabel), 0) = 1 AS septic FROM hourly_vitals GROUP BY ALL),
baseline AS (
  SELECT Patient_ID, variable, first(value ORDER BY Hour, value) FILTER (value IS NOT NULL AND NOT isnan(value)) AS value
  FROM cells GROUP BY ALL
),
compared AS (
  SELECT variable,
  count(value) FILTER (septic) AS septic_patients, avg(value) FILTER (septic) AS septic_mean, stddev_samp(value) FILTER (septic) AS septic_sd,
  quantile_cont(value, 0.25) FILTER (septic) AS septic_q1, quantile_cont(value, 0.5) FILTER (septic) AS septic_median, quantile_cont(value, 0.75) FILTER (septic) AS septic_q3,
  count(value) FILTER (NOT septic) AS other_patients, avg(value) FILTER (NOT septic) AS other_mean, stddev_samp(value) FILTER (NOT septic) AS other_sd,
  quantile_cont(value, 0.25) FILTER (NOT septic) AS other_q1, quantile_cont(value, 0.5) FILTER (NOT septic) AS other_median, quantile_cont(value, 0.75) FILTER (NOT septic) AS other_q3
  FROM baseline JOIN patients USING (Patient_ID) GROUP BY variable
)
SELECT *, (septic_mean - other_mean) / nullif(sqrt((septic_sd * septic_sd + other_sd * other_sd) / 2), 0) AS std_difference FROM compared
