-- Vitals of each patient hour over the six clock hours up to it, and the latest value of each.
WITH hours AS (
  SELECT Patient_ID, Hour,
    avg(DISTINCT CASE WHEN isnan(HR) THEN NULL ELSE HR END) AS HR,
    avg(DISTINCT CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) AS O2Sat,
    avg(DISTINCT CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) AS Temp,
    avg(DISTINCT CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) AS SBP,
    avg(DISTINCT CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) AS MAP,
    avg(DISTINCT CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) AS DBP,
    avg(DISTINCT CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) AS Resp,
    avg(DISTINCT CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) AS EtCO2,
    max(SepsisLabel) AS label
  FROM hourly_vitals GROUP BY ALL
)
SELECT h.Patient_ID, h.Hour,
  (SELECT arg_max(b.HR, b.Hour) FROM hours b WHERE b.Patient_ID = h.Patient_ID AND b.Hour <= h.Hour AND b.HR IS NOT NULL) AS HR_last,
  avg(r.HR) AS HR_mean, min(r.HR) AS HR_min, max(r.HR) AS HR_max,
  (SELECT arg_max(b.O2Sat, b.Hour) FROM hours b WHERE b.Patient_ID = h.Patient_ID AND b.Hour <= h.Hour AND b.O2Sat IS NOT NULL) AS O2Sat_last,
  avg(r.O2Sat) AS O2Sat_mean, min(r.O2Sat) AS O2Sat_min, max(r.O2Sat) AS O2Sat_max,
  (SELECT arg_max(b.Temp, b.Hour) FROM hours b WHERE b.Patient_ID = h.Patient_ID AND b.Hour <= h.Hour AND b.Temp IS NOT NULL) AS Temp_last,
  avg(r.Temp) AS Temp_mean, min(r.Temp) AS Temp_min, max(r.Temp) AS Temp_max,
  (SELECT arg_max(b.SBP, b.Hour) FROM hours b WHERE b.Patient_ID = h.Patient_ID AND b.Hour <= h.Hour AND b.SBP IS NOT NULL) AS SBP_last,
  avg(r.SBP) AS SBP_mean, min(r.SBP) AS SBP_min, max(r.SBP) AS SBP_max,
  (SELECT arg_max(b.MAP, b.Hour) FROM hours b WHERE b.Patient_ID = h.Patient_ID AND b.Hour <= h.Hour AND b.MAP IS NOT NULL) AS MAP_last,
  avg(r.MAP) AS MAP_mean, min(r.MAP) AS MAP_min, max(r.MAP) AS MAP_max,
  (SELECT arg_max(b.DBP, b.Hour) FROM hours b WHERE b.Patient_ID = h.Patient_ID AND b.Hour <= h.Hour AND b.DBP IS NOT NULL) AS DBP_last,
  avg(r.DBP) AS DBP_mean, min(r.DBP) AS DBP_min, max(r.DBP) AS DBP_max,
  (SELECT arg_max(b.Resp, b.Hour) FROM hours b WHERE b.Patient_ID = h.Patient_ID AND b.Hour <= h.Hour AND b.Resp IS NOT NULL) AS Resp_last,
  avg(r.Resp) AS Resp_mean, min(r.Resp) AS Resp_min, max(r.Resp) AS Resp_max,
  (SELECT arg_max(b.EtCO2, b.Hour) FROM hours b WHERE b.Patient_ID = h.Patient_ID AND b.Hour <= h.Hour AND b.EtCO2 IS NOT NULL) AS EtCO2_last,
  avg(r.EtCO2) AS EtCO2_mean, min(r.EtCO2) AS EtCO2_min, max(r.EtCO2) AS EtCO2_max,
  h.label
FROM hours h JOIN hours r ON r.Patient_ID = h.Patient_ID AND r.Hour BETWEEN h.Hour - 5 AND h.Hour
GROUP BY h.Patient_ID, h.Hour, h.label
