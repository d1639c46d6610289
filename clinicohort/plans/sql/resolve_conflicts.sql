-- Every hourly row with its patient's smallest label.
SELECT Patient_ID, Hour, CASE WHEN SepsisLabel IS NULL THEN NULL ELSE min(SepsisLabel) OVER (PARTITION BY Patient_ID) END AS label
FROM hourly_vitals
