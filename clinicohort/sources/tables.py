"""Declared schemas of the clinical tables and a reader that applies them.

Reading with a declared schema (rather than inferring one) keeps a job's types stable as files
arrive, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinicohort import presets
from clinicohort.sources.csv import read_csv

#: Session setting: ``csv`` reads ``<table>.csv`` (a file or folder with a header) instead of Parquet.
TABLE_FORMAT_CONF = "clinicohort.table.format"

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CHARTEVENTS = _schema(
    ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("caregiver_id", _L),
    ("charttime", _TS), ("storetime", _TS), ("itemid", _L), ("value", _S), ("valuenum", _D),
    ("valueuom", _S), ("warning", _I),
)

LABEVENTS = _schema(
    ("labevent_id", _L), ("subject_id", _L), ("hadm_id", _L), ("specimen_id", _L), ("itemid", _L),
    ("order_provider_id", _S), ("charttime", _TS), ("storetime", _TS), ("value", _S), ("valuenum", _D),
    ("valueuom", _S), ("ref_range_lower", _D), ("ref_range_upper", _D), ("flag", _S), ("priority", _S),
    ("comments", _S),
)

DIAGNOSES_ICD = _schema(
    ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("icd_code", _S), ("icd_version", _I),
)

D_ICD_DIAGNOSES = _schema(("icd_code", _S), ("icd_version", _I), ("long_title", _S))

DRGCODES = _schema(
    ("subject_id", _L), ("hadm_id", _L), ("drg_type", _S), ("drg_code", _S), ("description", _S),
    ("drg_severity", _I), ("drg_mortality", _I),
)

D_ITEMS = _schema(
    ("itemid", _L), ("label", _S), ("abbreviation", _S), ("linksto", _S), ("category", _S),
    ("unitname", _S), ("param_type", _S), ("lownormalvalue", _D), ("highnormalvalue", _D),
)

HOURLY_VITALS = _schema(
    ("Patient_ID", _L), ("Hour", _I), *[(c, _D) for c in presets.HOURLY_DOUBLES], ("SepsisLabel", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "chartevents": CHARTEVENTS,
    "labevents": LABEVENTS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "d_icd_diagnoses": D_ICD_DIAGNOSES,
    "drgcodes": DRGCODES,
    "d_items": D_ITEMS,
    "hourly_vitals": HOURLY_VITALS,
}


def table_path(data_dir: str, name: str, kind: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{kind}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one clinical table of ``data_dir`` with its declared schema, as Parquet unless the session says CSV."""
    if spark.conf.get(TABLE_FORMAT_CONF, "parquet") == "csv":
        return read_csv(spark, table_path(data_dir, name, "csv"), SCHEMAS[name])
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).chartevents``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
