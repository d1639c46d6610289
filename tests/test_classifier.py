"""The classifier job on a made-up cohort in which one reading decides the label."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from clinicohort.functions.values import convert_columns, fahrenheit_to_celsius, parse_number
from clinicohort.sources.csv import write_csv
from clinicohort.sources.tables import CHARTEVENTS, TABLE_FORMAT_CONF, Tables

SCHEMA = "subject_id long, charttime timestamp_ntz, has_sepsis boolean, signal string, noise string, unit string"


def made_up_cohort(spark):
    rng = np.random.default_rng(3)
    start, rows = dt.datetime(2150, 1, 1), []
    for subject in range(120):
        sick = subject % 3 == 0
        for hour in range(4):
            # Gaps, placeholders and censored texts stand among the numbers.
            signal = rng.choice(["___", f"{rng.normal(104 if sick else 98, 1):.1f}"], p=[0.1, 0.9])
            noise = rng.choice([None, "<0.1", f"{rng.normal():.2f}"])
            rows.append((subject, start + dt.timedelta(hours=hour), sick, str(signal), noise, "ab"[hour % 2]))
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def test_conversions_skip_absent_columns(spark):
    df = spark.createDataFrame([("212",), ("x",), (None,)], "t string")
    to_celsius = lambda c: fahrenheit_to_celsius(parse_number(c))
    found = convert_columns(df, {"t": to_celsius, "absent": F.upper}).collect()
    assert [r["t"] for r in found] == [100.0, None, None]


def test_jobs_read_csv_tables(spark, tmp_path):
    t = dt.datetime(2150, 1, 1, 8, 30)
    rows = [(1, 2, None, None, None, t, None, 220045, "80", 80.0, "bpm", 0), (2, 2, 3, None, None, t, t, 220210, "", None, None, None)]
    df = spark.createDataFrame(rows, CHARTEVENTS)
    write_csv(df, str(tmp_path / "chartevents.csv"))
    (tmp_path / "other").mkdir()
    head = ",".join(CHARTEVENTS.names)
    (tmp_path / "other" / "chartevents.csv").write_text(f"{head}\n1,2,,,,2150-01-01 08:30:00,,220045,80,80,bpm,0\n")
    spark.conf.set(TABLE_FORMAT_CONF, "csv")
    try:
        assert sorted(Tables(spark, str(tmp_path)).chartevents.collect()) == sorted(df.collect())
        assert Tables(spark, str(tmp_path / "other")).chartevents.collect() == df.where("row_id = 1").collect()
    finally:
        spark.conf.unset(TABLE_FORMAT_CONF)
