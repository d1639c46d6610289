-- Vital columns standardised with the population deviation.
SELECT Patient_ID, Hour,
  (CASE WHEN isnan(HR) THEN NULL ELSE HR END - avg(CASE WHEN isnan(HR) THEN NULL ELSE HR END) OVER ()) / CASE WHEN stddev_pop(CASE WHEN isnan(HR) THEN NULL ELSE HR END) OVER () = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN isnan(HR) THEN NULL ELSE HR END) OVER () END AS HR,
  (CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END - avg(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) OVER ()) / CASE WHEN stddev_pop(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) OVER () = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END) OVER () END AS O2Sat,
  (CASE WHEN isnan(Temp) THEN NULL ELSE Temp END - avg(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) OVER ()) / CASE WHEN stddev_pop(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) OVER () = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END) OVER () END AS Temp,
  (CASE WHEN isnan(SBP) THEN NULL ELSE SBP END - avg(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) OVER ()) / CASE WHEN stddev_pop(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) OVER () = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END) OVER () END AS SBP,
  (CASE WHEN isnan(MAP) THEN NULL ELSE MAP END - avg(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) OVER ()) / CASE WHEN stddev_pop(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) OVER () = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END) OVER () END AS MAP,
  (CASE WHEN isnan(DBP) THEN NULL ELSE DBP END - avg(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) OVER ()) / CASE WHEN stddev_pop(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) OVER () = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END) OVER () END AS DBP,
  (CASE WHEN isnan(Resp) THEN NULL ELSE Resp END - avg(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) OVER ()) / CASE WHEN stddev_pop(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) OVER () = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END) OVER () END AS Resp,
  (CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END - avg(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) OVER ()) / CASE WHEN stddev_pop(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) OVER () = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END) OVER () END AS EtCO2
FROM hourly_vitals
