-- Accuracy, correct count, precision, recall and F1 of the warning flag for the positive label.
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
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE SepsisLabel = (CASE WHEN score >= 5 THEN 1 ELSE 0 END)) AS correct,
    count(*) FILTER (WHERE SepsisLabel = 1 AND score >= 5) AS tp,
    count(*) FILTER (WHERE SepsisLabel <> 1 AND score >= 5) AS fp,
    count(*) FILTER (WHERE SepsisLabel = 1 AND score < 5) AS fn,
    count(*) FILTER (WHERE SepsisLabel <> 1 AND score < 5) AS tn
  FROM scores
),
m AS (
  SELECT n, correct, tp, fp, fn, tn,
    coalesce(CAST(correct AS DOUBLE) / nullif(n, 0), 0.0) AS accuracy,
    coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
    coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
    coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0.0) AS specificity
  FROM c
)
SELECT 'accuracy' AS metric, accuracy AS value FROM m
UNION ALL SELECT 'correct', CAST(correct AS DOUBLE) FROM m
UNION ALL SELECT 'precision', precision FROM m
UNION ALL SELECT 'recall', recall FROM m
UNION ALL SELECT 'f1', CASE WHEN precision + recall = 0 THEN 0.0 ELSE (1 + 1.0) * precision * recall / (1.0 * precision + recall) END FROM m
