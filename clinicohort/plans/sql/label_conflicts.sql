-- Patients with both labels, rows per label and first positive hour.
SELECT Patient_ID, count(*) FILTER (WHERE SepsisLabel = 0) AS rows_0, count(*) FILTER (WHERE SepsisLabel = 1) AS rows_1,
  min(CASE WHEN SepsisLabel = 1 THEN Hour END) AS first_positive_hour
FROM hourly_vitals GROUP BY Patient_ID
HAVING count(*) FILTER (WHERE SepsisLabel = 0) > 0 AND count(*) FILTER (WHERE SepsisLabel = 1) > 0
