-- Vital columns rescaled to [0, 1] by their table-wide minimum and maximum.
SELECT Patient_ID, Hour,
  CASE WHEN max(CASE WHEN isnan(HR) THEN NULL ELSE HR END) OVER () = min(CASE WHEN isnan(HR) THEN NULL ELSE HR END) OVER () THEN 0.0 * CASE WHEN isnan(HR) THEN NULL ELSE HR END ELSE (CASE WHEN isnan(HR) THEN NULL ELSE HR END - min(CASE WHEN isnan(HR) THEN NULL ELSE HR END) OVER ()) / (max(CASE WHEN isnan(HR) THEN NULL ELSE HR END) OVER () - min(CASE WHEN isnan(HR) THEN NULL ELSE HR END) OVER ()) END AS HR,
  CASE WHEN max(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) OVER () = min(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) OVER () THEN 0.0 * CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END ELSE (CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END - min(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) OVER ()) / (max(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) OVER () - min(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) OVER ()) END AS O2Sat,
  CASE WHEN max(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) OVER () = min(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) OVER () THEN 0.0 * CASE WHEN isnan(Temp) THEN NULL ELSE Temp END ELSE (CASE WHEN isnan(Temp) THEN NULL ELSE Temp END - min(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) OVER ()) / (max(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) OVER () - min(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) OVER ()) END AS Temp,
  CASE WHEN max(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) OVER () = min(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) OVER () THEN 0.0 * CASE WHEN isnan(SBP) THEN NULL ELSE SBP END ELSE (CASE WHEN isnan(SBP) THEN NULL ELSE SBP END - min(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) OVER ()) / (max(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) OVER () - min(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) OVER ()) END AS SBP,
  CASE WHEN max(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) OVER () = min(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) OVER () THEN 0.0 * CASE WHEN isnan(MAP) THEN NULL ELSE MAP END ELSE (CASE WHEN isnan(MAP) THEN NULL ELSE MAP END - min(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) OVER ()) / (max(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) OVER () - min(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) OVER ()) END AS MAP,
  CASE WHEN max(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) OVER () = min(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) OVER () THEN 0.0 * CASE WHEN isnan(DBP) THEN NULL ELSE DBP END ELSE (CASE WHEN isnan(DBP) THEN NULL ELSE DBP END - min(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) OVER ()) / (max(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) OVER () - min(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) OVER ()) END AS DBP,
  CASE WHEN max(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) OVER () = min(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) OVER () THEN 0.0 * CASE WHEN isnan(Resp) THEN NULL ELSE Resp END ELSE (CASE WHEN isnan(Resp) THEN NULL ELSE Resp END - min(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) OVER ()) / (max(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) OVER () - min(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) OVER ()) END AS Resp,
  CASE WHEN max(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) OVER () = min(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) OVER () THEN 0.0 * CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END ELSE (CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END - min(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) OVER ()) / (max(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) OVER () - min(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) OVER ()) END AS EtCO2
FROM hourly_vitals
