-- One row per subject with a decoded diagnosis: does any title mention sepsis (any case)?
SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS has_disease
FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code
GROUP BY d.subject_id
