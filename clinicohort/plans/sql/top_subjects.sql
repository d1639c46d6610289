-- The ten subjects with the most bedside rows, ties by smaller id.
SELECT subject_id, rows, CAST(row_number() OVER (ORDER BY rows DESC, subject_id) AS INTEGER) AS rank
FROM (SELECT subject_id, count(*) AS rows FROM chartevents GROUP BY subject_id) t
ORDER BY rows DESC, subject_id LIMIT 10
