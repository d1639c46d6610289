-- One row per patient with a column per early hour and warning vital (smallest value on ties).
SELECT Patient_ID,
  min(CASE WHEN Hour = 0 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h0_HR,
  min(CASE WHEN Hour = 0 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h0_SBP,
  min(CASE WHEN Hour = 0 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h0_Resp,
  min(CASE WHEN Hour = 0 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h0_Temp,
  min(CASE WHEN Hour = 1 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h1_HR,
  min(CASE WHEN Hour = 1 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h1_SBP,
  min(CASE WHEN Hour = 1 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h1_Resp,
  min(CASE WHEN Hour = 1 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h1_Temp,
  min(CASE WHEN Hour = 2 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h2_HR,
  min(CASE WHEN Hour = 2 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h2_SBP,
  min(CASE WHEN Hour = 2 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h2_Resp,
  min(CASE WHEN Hour = 2 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h2_Temp,
  min(CASE WHEN Hour = 3 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h3_HR,
  min(CASE WHEN Hour = 3 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h3_SBP,
  min(CASE WHEN Hour = 3 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h3_Resp,
  min(CASE WHEN Hour = 3 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h3_Temp,
  min(CASE WHEN Hour = 4 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h4_HR,
  min(CASE WHEN Hour = 4 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h4_SBP,
  min(CASE WHEN Hour = 4 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h4_Resp,
  min(CASE WHEN Hour = 4 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h4_Temp,
  min(CASE WHEN Hour = 5 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h5_HR,
  min(CASE WHEN Hour = 5 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h5_SBP,
  min(CASE WHEN Hour = 5 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h5_Resp,
  min(CASE WHEN Hour = 5 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h5_Temp,
  min(CASE WHEN Hour = 6 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h6_HR,
  min(CASE WHEN Hour = 6 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h6_SBP,
  min(CASE WHEN Hour = 6 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h6_Resp,
  min(CASE WHEN Hour = 6 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h6_Temp,
  min(CASE WHEN Hour = 7 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h7_HR,
  min(CASE WHEN Hour = 7 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h7_SBP,
  min(CASE WHEN Hour = 7 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h7_Resp,
  min(CASE WHEN Hour = 7 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h7_Temp,
  min(CASE WHEN Hour = 8 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h8_HR,
  min(CASE WHEN Hour = 8 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h8_SBP,
  min(CASE WHEN Hour = 8 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h8_Resp,
  min(CASE WHEN Hour = 8 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h8_Temp,
  min(CASE WHEN Hour = 9 THEN CASE WHEN isnan(HR) THEN NULL ELSE HR END END) AS patient_h9_HR,
  min(CASE WHEN Hour = 9 THEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END END) AS patient_h9_SBP,
  min(CASE WHEN Hour = 9 THEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END END) AS patient_h9_Resp,
  min(CASE WHEN Hour = 9 THEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END END) AS patient_h9_Temp
FROM hourly_vitals WHERE Hour IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) GROUP BY Patient_ID
