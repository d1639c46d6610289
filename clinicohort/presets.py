"""Clinical defaults: item dictionaries, score bands, target codes and panel column lists.

Every operator takes these as parameters; the values here are only the defaults.
"""

from __future__ import annotations

# Bedside items widened into the vitals panel: item id -> column name
# (names in lower case, spaces as underscores). 223762 is Celsius, 223761 Fahrenheit.
VITAL_ITEMS: dict[int, str] = {
    220045: "heart_rate",
    220210: "respiratory_rate",
    223762: "temperature_celsius",
    223761: "temperature_fahrenheit",
    225651: "direct_bilirubin",
}

# Lab and bedside items widened into the merged panel: item id -> analysis name.
LAB_ITEMS: dict[int, str] = {
    51222: "Hemoglobin",
    51279: "Red Blood Cell",
    51240: "Large Platelets",
    50861: "Alanine Aminotransferase (ALT)",
    50878: "Aspartate Aminotransferase (AST)",
    225651: "Direct Bilirubin",
    50867: "Amylase",
    51301: "White Blood Cells",
    227444: "C Reactive Protein (CRP)",
    225170: "Platelets",
    220615: "Creatinine (serum)",
    225690: "Total Bilirubin",
    229761: "Creatinine (whole blood)",
    226751: "CreatinineApacheIIScore",
    226752: "CreatinineApacheIIValue",
    227005: "Creatinine_ApacheIV",
    51221: "Hematocrit",
    51265: "Platelet Count",
    51248: "MCH",
    51250: "MCV",
    51249: "MCHC",
    50912: "Creatinine",
    50920: "Estimated GFR (MDRD equation)",
}

# The same items with one short column name each.
RESULT_COLUMNS: dict[int, str] = {
    51222: "hemoglobin",
    51279: "red_blood_cell",
    51240: "large_platelets",
    50861: "alt",
    50878: "ast",
    225651: "direct_bilirubin",
    50867: "amylase",
    51301: "white_blood_cells",
    227444: "crp",
    225170: "platelets",
    220615: "creatinine_serum",
    225690: "total_bilirubin",
    229761: "creatinine_whole_blood",
    226751: "creatinine_apache_ii_score",
    226752: "creatinine_apache_ii_value",
    227005: "creatinine_apache_iv",
    51221: "hematocrit",
    51265: "platelet_count",
    51248: "mch",
    51250: "mcv",
    51249: "mchc",
    50912: "creatinine",
    50920: "estimated_gfr",
}

# Duplicate measurements and the column that takes them in, in order: a later one wins.
DUPLICATE_RESULTS: dict[str, str] = {
    "creatinine_whole_blood": "creatinine",
    "creatinine_serum": "creatinine",
    "platelets": "platelet_count",
    "creatinine_apache_iv": "creatinine",
}

# Early-warning inputs of the snapshot jobs, in snapshot column order.
SNAPSHOT_ITEMS: dict[int, str] = {
    225309: "sbp",
    220045: "heart_rate",
    220210: "resp_rate",
    223762: "temperature",
}

SYSTOLIC_ITEM = 225309
HEART_RATE_ITEM = 220045
RESP_RATE_ITEM = 220210
TEMP_CELSIUS_ITEM = 223762
TEMP_FAHRENHEIT_ITEM = 223761

# Target condition: title pattern and billing group (DRG) codes.
DISEASE_PATTERN = "sepsis"
TARGET_DRG_CODES: tuple[int, ...] = (870, 871, 872)

# Placeholder texts that mean "no value".
NULL_TOKENS: tuple[str, ...] = ("___", "-")
CENSORED_TOKEN = "<0.1"

# Hourly panel column groups.
HOURLY_VITALS: list[str] = ["HR", "O2Sat", "Temp", "SBP", "MAP", "DBP", "Resp", "EtCO2"]
HOURLY_LABS: list[str] = [
    "BaseExcess", "HCO3", "FiO2", "pH", "PaCO2", "SaO2", "AST", "BUN", "Alkalinephos", "Calcium",
    "Chloride", "Creatinine", "Bilirubin_direct", "Glucose", "Lactate", "Magnesium", "Phosphate",
    "Potassium", "Bilirubin_total", "TroponinI", "Hct", "Hgb", "PTT", "WBC", "Fibrinogen", "Platelets",
]
HOURLY_CONTEXT: list[str] = ["Age", "Gender", "Unit1", "Unit2", "HospAdmTime", "ICULOS"]
HOURLY_MEASURES: list[str] = HOURLY_VITALS + HOURLY_LABS          # the 34 vital and lab columns
HOURLY_DOUBLES: list[str] = HOURLY_MEASURES + HOURLY_CONTEXT      # all 40 double columns
WARNING_VITALS: list[str] = ["HR", "SBP", "Resp", "Temp"]         # flattened by default

# Features of the balanced-cohort models (merged panel names).
COHORT_FEATURES: list[str] = [
    "Alanine Aminotransferase (ALT)", "Amylase", "Aspartate Aminotransferase (AST)", "Hemoglobin",
    "Large Platelets", "Red Blood Cell", "White Blood Cells", "heart_rate", "respiratory_rate",
    "temperature_celsius", "direct_bilirubin",
]

# Text shown for a predicted class: 0 is "healthy", anything else "sick" (Russian).
HEALTHY_TEXT = "Здоров"
SICK_TEXT = "Болен"

# Value used for missing features before scoring new rows.
MISSING_SENTINEL = -100000.0
