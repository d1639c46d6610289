-- Each variable's last non-null value per patient (largest on ties) and the largest label.
SELECT Patient_ID,
  arg_max(CASE WHEN isnan(HR) THEN NULL ELSE HR END, CASE WHEN CASE WHEN isnan(HR) THEN NULL ELSE HR END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(HR) THEN NULL ELSE HR END} END) AS HR,
  arg_max(CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END, CASE WHEN CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(O2Sat) THEN NULL ELSE O2Sat END} END) AS O2Sat,
  arg_max(CASE WHEN isnan(Temp) THEN NULL ELSE Temp END, CASE WHEN CASE WHEN isnan(Temp) THEN NULL ELSE Temp END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Temp) THEN NULL ELSE Temp END} END) AS Temp,
  arg_max(CASE WHEN isnan(SBP) THEN NULL ELSE SBP END, CASE WHEN CASE WHEN isnan(SBP) THEN NULL ELSE SBP END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(SBP) THEN NULL ELSE SBP END} END) AS SBP,
  arg_max(CASE WHEN isnan(MAP) THEN NULL ELSE MAP END, CASE WHEN CASE WHEN isnan(MAP) THEN NULL ELSE MAP END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(MAP) THEN NULL ELSE MAP END} END) AS MAP,
  arg_max(CASE WHEN isnan(DBP) THEN NULL ELSE DBP END, CASE WHEN CASE WHEN isnan(DBP) THEN NULL ELSE DBP END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(DBP) THEN NULL ELSE DBP END} END) AS DBP,
  arg_max(CASE WHEN isnan(Resp) THEN NULL ELSE Resp END, CASE WHEN CASE WHEN isnan(Resp) THEN NULL ELSE Resp END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Resp) THEN NULL ELSE Resp END} END) AS Resp,
  arg_max(CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END, CASE WHEN CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(EtCO2) THEN NULL ELSE EtCO2 END} END) AS EtCO2,
  arg_max(CASE WHEN isnan(BaseExcess) THEN NULL ELSE BaseExcess END, CASE WHEN CASE WHEN isnan(BaseExcess) THEN NULL ELSE BaseExcess END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(BaseExcess) THEN NULL ELSE BaseExcess END} END) AS BaseExcess,
  arg_max(CASE WHEN isnan(HCO3) THEN NULL ELSE HCO3 END, CASE WHEN CASE WHEN isnan(HCO3) THEN NULL ELSE HCO3 END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(HCO3) THEN NULL ELSE HCO3 END} END) AS HCO3,
  arg_max(CASE WHEN isnan(FiO2) THEN NULL ELSE FiO2 END, CASE WHEN CASE WHEN isnan(FiO2) THEN NULL ELSE FiO2 END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(FiO2) THEN NULL ELSE FiO2 END} END) AS FiO2,
  arg_max(CASE WHEN isnan(pH) THEN NULL ELSE pH END, CASE WHEN CASE WHEN isnan(pH) THEN NULL ELSE pH END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(pH) THEN NULL ELSE pH END} END) AS pH,
  arg_max(CASE WHEN isnan(PaCO2) THEN NULL ELSE PaCO2 END, CASE WHEN CASE WHEN isnan(PaCO2) THEN NULL ELSE PaCO2 END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(PaCO2) THEN NULL ELSE PaCO2 END} END) AS PaCO2,
  arg_max(CASE WHEN isnan(SaO2) THEN NULL ELSE SaO2 END, CASE WHEN CASE WHEN isnan(SaO2) THEN NULL ELSE SaO2 END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(SaO2) THEN NULL ELSE SaO2 END} END) AS SaO2,
  arg_max(CASE WHEN isnan(AST) THEN NULL ELSE AST END, CASE WHEN CASE WHEN isnan(AST) THEN NULL ELSE AST END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(AST) THEN NULL ELSE AST END} END) AS AST,
  arg_max(CASE WHEN isnan(BUN) THEN NULL ELSE BUN END, CASE WHEN CASE WHEN isnan(BUN) THEN NULL ELSE BUN END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(BUN) THEN NULL ELSE BUN END} END) AS BUN,
  arg_max(CASE WHEN isnan(Alkalinephos) THEN NULL ELSE Alkalinephos END, CASE WHEN CASE WHEN isnan(Alkalinephos) THEN NULL ELSE Alkalinephos END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Alkalinephos) THEN NULL ELSE Alkalinephos END} END) AS Alkalinephos,
  arg_max(CASE WHEN isnan(Calcium) THEN NULL ELSE Calcium END, CASE WHEN CASE WHEN isnan(Calcium) THEN NULL ELSE Calcium END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Calcium) THEN NULL ELSE Calcium END} END) AS Calcium,
  arg_max(CASE WHEN isnan(Chloride) THEN NULL ELSE Chloride END, CASE WHEN CASE WHEN isnan(Chloride) THEN NULL ELSE Chloride END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Chloride) THEN NULL ELSE Chloride END} END) AS Chloride,
  arg_max(CASE WHEN isnan(Creatinine) THEN NULL ELSE Creatinine END, CASE WHEN CASE WHEN isnan(Creatinine) THEN NULL ELSE Creatinine END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Creatinine) THEN NULL ELSE Creatinine END} END) AS Creatinine,
  arg_max(CASE WHEN isnan(Bilirubin_direct) THEN NULL ELSE Bilirubin_direct END, CASE WHEN CASE WHEN isnan(Bilirubin_direct) THEN NULL ELSE Bilirubin_direct END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Bilirubin_direct) THEN NULL ELSE Bilirubin_direct END} END) AS Bilirubin_direct,
  arg_max(CASE WHEN isnan(Glucose) THEN NULL ELSE Glucose END, CASE WHEN CASE WHEN isnan(Glucose) THEN NULL ELSE Glucose END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Glucose) THEN NULL ELSE Glucose END} END) AS Glucose,
  arg_max(CASE WHEN isnan(Lactate) THEN NULL ELSE Lactate END, CASE WHEN CASE WHEN isnan(Lactate) THEN NULL ELSE Lactate END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Lactate) THEN NULL ELSE Lactate END} END) AS Lactate,
  arg_max(CASE WHEN isnan(Magnesium) THEN NULL ELSE Magnesium END, CASE WHEN CASE WHEN isnan(Magnesium) THEN NULL ELSE Magnesium END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Magnesium) THEN NULL ELSE Magnesium END} END) AS Magnesium,
  arg_max(CASE WHEN isnan(Phosphate) THEN NULL ELSE Phosphate END, CASE WHEN CASE WHEN isnan(Phosphate) THEN NULL ELSE Phosphate END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Phosphate) THEN NULL ELSE Phosphate END} END) AS Phosphate,
  arg_max(CASE WHEN isnan(Potassium) THEN NULL ELSE Potassium END, CASE WHEN CASE WHEN isnan(Potassium) THEN NULL ELSE Potassium END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Potassium) THEN NULL ELSE Potassium END} END) AS Potassium,
  arg_max(CASE WHEN isnan(Bilirubin_total) THEN NULL ELSE Bilirubin_total END, CASE WHEN CASE WHEN isnan(Bilirubin_total) THEN NULL ELSE Bilirubin_total END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Bilirubin_total) THEN NULL ELSE Bilirubin_total END} END) AS Bilirubin_total,
  arg_max(CASE WHEN isnan(TroponinI) THEN NULL ELSE TroponinI END, CASE WHEN CASE WHEN isnan(TroponinI) THEN NULL ELSE TroponinI END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(TroponinI) THEN NULL ELSE TroponinI END} END) AS TroponinI,
  arg_max(CASE WHEN isnan(Hct) THEN NULL ELSE Hct END, CASE WHEN CASE WHEN isnan(Hct) THEN NULL ELSE Hct END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Hct) THEN NULL ELSE Hct END} END) AS Hct,
  arg_max(CASE WHEN isnan(Hgb) THEN NULL ELSE Hgb END, CASE WHEN CASE WHEN isnan(Hgb) THEN NULL ELSE Hgb END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Hgb) THEN NULL ELSE Hgb END} END) AS Hgb,
  arg_max(CASE WHEN isnan(PTT) THEN NULL ELSE PTT END, CASE WHEN CASE WHEN isnan(PTT) THEN NULL ELSE PTT END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(PTT) THEN NULL ELSE PTT END} END) AS PTT,
  arg_max(CASE WHEN isnan(WBC) THEN NULL ELSE WBC END, CASE WHEN CASE WHEN isnan(WBC) THEN NULL ELSE WBC END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(WBC) THEN NULL ELSE WBC END} END) AS WBC,
  arg_max(CASE WHEN isnan(Fibrinogen) THEN NULL ELSE Fibrinogen END, CASE WHEN CASE WHEN isnan(Fibrinogen) THEN NULL ELSE Fibrinogen END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Fibrinogen) THEN NULL ELSE Fibrinogen END} END) AS Fibrinogen,
  arg_max(CASE WHEN isnan(Platelets) THEN NULL ELSE Platelets END, CASE WHEN CASE WHEN isnan(Platelets) THEN NULL ELSE Platelets END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Platelets) THEN NULL ELSE Platelets END} END) AS Platelets,
  arg_max(CASE WHEN isnan(Age) THEN NULL ELSE Age END, CASE WHEN CASE WHEN isnan(Age) THEN NULL ELSE Age END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Age) THEN NULL ELSE Age END} END) AS Age,
  arg_max(CASE WHEN isnan(Gender) THEN NULL ELSE Gender END, CASE WHEN CASE WHEN isnan(Gender) THEN NULL ELSE Gender END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Gender) THEN NULL ELSE Gender END} END) AS Gender,
  arg_max(CASE WHEN isnan(Unit1) THEN NULL ELSE Unit1 END, CASE WHEN CASE WHEN isnan(Unit1) THEN NULL ELSE Unit1 END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Unit1) THEN NULL ELSE Unit1 END} END) AS Unit1,
  arg_max(CASE WHEN isnan(Unit2) THEN NULL ELSE Unit2 END, CASE WHEN CASE WHEN isnan(Unit2) THEN NULL ELSE Unit2 END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(Unit2) THEN NULL ELSE Unit2 END} END) AS Unit2,
  arg_max(CASE WHEN isnan(HospAdmTime) THEN NULL ELSE HospAdmTime END, CASE WHEN CASE WHEN isnan(HospAdmTime) THEN NULL ELSE HospAdmTime END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(HospAdmTime) THEN NULL ELSE HospAdmTime END} END) AS HospAdmTime,
  arg_max(CASE WHEN isnan(ICULOS) THEN NULL ELSE ICULOS END, CASE WHEN CASE WHEN isnan(ICULOS) THEN NULL ELSE ICULOS END IS NOT NULL THEN {'h': Hour, 'v': CASE WHEN isnan(ICULOS) THEN NULL ELSE ICULOS END} END) AS ICULOS,
  max(SepsisLabel) AS SepsisLabel
FROM hourly_vitals GROUP BY Patient_ID
