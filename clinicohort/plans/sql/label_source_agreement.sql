-- Subjects per (title label, billing-code label).
WITH pop AS (SELECT subject_id FROM diagnoses_icd UNION SELECT subject_id FROM drgcodes),
t AS (
  SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS text_label
  FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code GROUP BY d.subject_id
),
c AS (
  SELECT subject_id, bool_or(coalesce(TRY_CAST(trim(drg_code) AS DOUBLE) IN (870, 871, 872), false)) AS code_label
  FROM drgcodes GROUP BY subject_id
)
SELECT t.text_label, c.code_label, count(*) AS subjects
FROM pop LEFT JOIN t ON pop.subject_id = t.subject_id LEFT JOIN c ON pop.subject_id = c.subject_id
GROUP BY t.text_label, c.code_label
