-- Lab and bedside results and labelled vitals per subject and time, a value and a unit column per item.
WITH attached AS (
WITH labels AS (
  SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS has_sepsis
  FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code
  GROUP BY d.subject_id
),
panel AS (
  SELECT * FROM (
SELECT subject_id, charttime,
  arg_min(value, CASE WHEN itemid = 220045 AND value IS NOT NULL THEN row_id END) AS heart_rate,
  arg_min(valueuom, CASE WHEN itemid = 220045 AND valueuom IS NOT NULL THEN row_id END) AS heart_rate_valueuom,
  arg_min(value, CASE WHEN itemid = 220210 AND value IS NOT NULL THEN row_id END) AS respiratory_rate,
  arg_min(valueuom, CASE WHEN itemid = 220210 AND valueuom IS NOT NULL THEN row_id END) AS respiratory_rate_valueuom,
  arg_min(value, CASE WHEN itemid = 223762 AND value IS NOT NULL THEN row_id END) AS temperature_celsius,
  arg_min(valueuom, CASE WHEN itemid = 223762 AND valueuom IS NOT NULL THEN row_id END) AS temperature_celsius_valueuom,
  arg_min(value, CASE WHEN itemid = 223761 AND value IS NOT NULL THEN row_id END) AS temperature_fahrenheit,
  arg_min(valueuom, CASE WHEN itemid = 223761 AND valueuom IS NOT NULL THEN row_id END) AS temperature_fahrenheit_valueuom,
  arg_min(value, CASE WHEN itemid = 225651 AND value IS NOT NULL THEN row_id END) AS direct_bilirubin,
  arg_min(valueuom, CASE WHEN itemid = 225651 AND valueuom IS NOT NULL THEN row_id END) AS direct_bilirubin_valueuom
FROM chartevents WHERE itemid IN (220045, 220210, 223762, 223761, 225651)
GROUP BY subject_id, charttime
  ) p WHERE heart_rate IS NOT NULL OR heart_rate_valueuom IS NOT NULL OR respiratory_rate IS NOT NULL OR respiratory_rate_valueuom IS NOT NULL OR temperature_celsius IS NOT NULL OR temperature_celsius_valueuom IS NOT NULL OR temperature_fahrenheit IS NOT NULL OR temperature_fahrenheit_valueuom IS NOT NULL OR direct_bilirubin IS NOT NULL OR direct_bilirubin_valueuom IS NOT NULL
)
SELECT p.subject_id, p.charttime, p.heart_rate, p.respiratory_rate,
  CASE WHEN TRY_CAST(trim(p.temperature_fahrenheit) AS DOUBLE) IS NOT NULL
       THEN (TRY_CAST(trim(p.temperature_fahrenheit) AS DOUBLE) - 32.0) * 5.0 / 9.0
       ELSE TRY_CAST(trim(p.temperature_celsius) AS DOUBLE) END AS temperature_celsius,
  p.direct_bilirubin, l.has_sepsis
FROM panel p LEFT JOIN labels l ON p.subject_id = l.subject_id
),
events AS (
  SELECT subject_id, charttime, itemid, value, valueuom, false AS bedside, labevent_id AS number FROM labevents WHERE itemid IN (51222, 51279, 51240, 50861, 50878, 225651, 50867, 51301, 227444, 225170, 220615, 225690, 229761, 226751, 226752, 227005, 51221, 51265, 51248, 51250, 51249, 50912, 50920)
  UNION ALL
  SELECT subject_id, charttime, itemid, value, valueuom, true, row_id FROM chartevents WHERE itemid IN (51222, 51279, 51240, 50861, 50878, 225651, 50867, 51301, 227444, 225170, 220615, 225690, 229761, 226751, 226752, 227005, 51221, 51265, 51248, 51250, 51249, 50912, 50920)
),
results AS (
  SELECT subject_id, charttime,
    arg_min(value, (bedside, number)) FILTER (itemid = 51222 AND value IS NOT NULL) AS hemoglobin,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51222 AND valueuom IS NOT NULL) AS hemoglobin_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 51279 AND value IS NOT NULL) AS red_blood_cell,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51279 AND valueuom IS NOT NULL) AS red_blood_cell_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 51240 AND value IS NOT NULL) AS large_platelets,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51240 AND valueuom IS NOT NULL) AS large_platelets_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 50861 AND value IS NOT NULL) AS alt,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 50861 AND valueuom IS NOT NULL) AS alt_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 50878 AND value IS NOT NULL) AS ast,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 50878 AND valueuom IS NOT NULL) AS ast_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 225651 AND value IS NOT NULL) AS direct_bilirubin,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 225651 AND valueuom IS NOT NULL) AS direct_bilirubin_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 50867 AND value IS NOT NULL) AS amylase,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 50867 AND valueuom IS NOT NULL) AS amylase_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 51301 AND value IS NOT NULL) AS white_blood_cells,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51301 AND valueuom IS NOT NULL) AS white_blood_cells_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 227444 AND value IS NOT NULL) AS crp,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 227444 AND valueuom IS NOT NULL) AS crp_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 225170 AND value IS NOT NULL) AS platelets,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 225170 AND valueuom IS NOT NULL) AS platelets_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 220615 AND value IS NOT NULL) AS creatinine_serum,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 220615 AND valueuom IS NOT NULL) AS creatinine_serum_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 225690 AND value IS NOT NULL) AS total_bilirubin,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 225690 AND valueuom IS NOT NULL) AS total_bilirubin_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 229761 AND value IS NOT NULL) AS creatinine_whole_blood,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 229761 AND valueuom IS NOT NULL) AS creatinine_whole_blood_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 226751 AND value IS NOT NULL) AS creatinine_apache_ii_score,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 226751 AND valueuom IS NOT NULL) AS creatinine_apache_ii_score_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 226752 AND value IS NOT NULL) AS creatinine_apache_ii_value,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 226752 AND valueuom IS NOT NULL) AS creatinine_apache_ii_value_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 227005 AND value IS NOT NULL) AS creatinine_apache_iv,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 227005 AND valueuom IS NOT NULL) AS creatinine_apache_iv_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 51221 AND value IS NOT NULL) AS hematocrit,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51221 AND valueuom IS NOT NULL) AS hematocrit_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 51265 AND value IS NOT NULL) AS platelet_count,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51265 AND valueuom IS NOT NULL) AS platelet_count_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 51248 AND value IS NOT NULL) AS mch,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51248 AND valueuom IS NOT NULL) AS mch_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 51250 AND value IS NOT NULL) AS mcv,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51250 AND valueuom IS NOT NULL) AS mcv_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 51249 AND value IS NOT NULL) AS mchc,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 51249 AND valueuom IS NOT NULL) AS mchc_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 50912 AND value IS NOT NULL) AS creatinine,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 50912 AND valueuom IS NOT NULL) AS creatinine_valueuom,
    arg_min(value, (bedside, number)) FILTER (itemid = 50920 AND value IS NOT NULL) AS estimated_gfr,
    arg_min(valueuom, (bedside, number)) FILTER (itemid = 50920 AND valueuom IS NOT NULL) AS estimated_gfr_valueuom
  FROM events GROUP BY ALL HAVING count(value) > 0
),
labels AS (
  SELECT d.subject_id, bool_or(coalesce(regexp_matches(c.long_title, 'sepsis', 'i'), false)) AS has_sepsis
  FROM diagnoses_icd d JOIN d_icd_diagnoses c ON d.icd_code = c.icd_code GROUP BY ALL
)
SELECT subject_id, charttime, r.hemoglobin, r.hemoglobin_valueuom, r.red_blood_cell, r.red_blood_cell_valueuom, r.large_platelets, r.large_platelets_valueuom, r.alt, r.alt_valueuom, r.ast, r.ast_valueuom, r.direct_bilirubin, r.direct_bilirubin_valueuom, r.amylase, r.amylase_valueuom, r.white_blood_cells, r.white_blood_cells_valueuom, r.crp, r.crp_valueuom, r.platelets, r.platelets_valueuom, r.creatinine_serum, r.creatinine_serum_valueuom, r.total_bilirubin, r.total_bilirubin_valueuom, r.creatinine_whole_blood, r.creatinine_whole_blood_valueuom, r.creatinine_apache_ii_score, r.creatinine_apache_ii_score_valueuom, r.creatinine_apache_ii_value, r.creatinine_apache_ii_value_valueuom, r.creatinine_apache_iv, r.creatinine_apache_iv_valueuom, r.hematocrit, r.hematocrit_valueuom, r.platelet_count, r.platelet_count_valueuom, r.mch, r.mch_valueuom, r.mcv, r.mcv_valueuom, r.mchc, r.mchc_valueuom, r.creatinine, r.creatinine_valueuom, r.estimated_gfr, r.estimated_gfr_valueuom,
  a.heart_rate, a.respiratory_rate, a.temperature_celsius, l.has_sepsis
FROM results r FULL JOIN attached a USING (subject_id, charttime) LEFT JOIN labels l USING (subject_id)
