-- Every hourly row with its patient's largest label.
SELECT Patient_ID, Hour, SepsisLabel, max(SepsisLabel) OVER (PARTITION BY Patient_ID) AS ever_septic FROM hourly_vitals
