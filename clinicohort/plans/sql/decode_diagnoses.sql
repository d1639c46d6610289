-- Diagnosis codes replaced by dictionary titles: exact code match, version ignored.
SELECT d.subject_id, c.long_title
FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code
