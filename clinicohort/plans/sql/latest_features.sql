-- Per subject, each chosen item's valuenum on its last row by row_id (NaN as null).
WITH snap AS (
  SELECT subject_id,
    arg_max_null(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 225309 THEN row_id END) AS "225309",
    arg_max_null(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 220045 THEN row_id END) AS "220045",
    arg_max_null(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 220210 THEN row_id END) AS "220210",
    arg_max_null(CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END, CASE WHEN itemid = 223762 THEN row_id END) AS "223762"
  FROM chartevents WHERE itemid IN (225309, 220045, 220210, 223762) GROUP BY subject_id
)
SELECT * FROM snap
