-- Labelled snapshot rows with all four features present.
WITH snap AS (
  SELECT subject_id,
    arg_max_null(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 225309 THEN row_id END) AS "225309",
    arg_max_null(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 220045 THEN row_id END) AS "220045",
    arg_max_null(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 220210 THEN row_id END) AS "220210",
    arg_max_null(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 223762 THEN row_id END) AS "223762"
  FROM chartevents WHERE itemid IN (225309, 220045, 220210, 223762) GROUP BY subject_id
),
pos AS (
  SELECT DISTINCT subject_id FROM drgcodes WHERE TRY_CAST(trim(drg_code) AS DOUBLE) IN (870, 871, 872)
),
lab AS (
  SELECT s.*, CASE WHEN p.subject_id IS NULL THEN 0 ELSE 1 END AS diagnosis
  FROM snap s LEFT JOIN pos p ON s.subject_id = p.subject_id
)
SELECT * FROM lab WHERE "225309" IS NOT NULL AND "220045" IS NOT NULL AND "220210" IS NOT NULL AND "223762" IS NOT NULL
