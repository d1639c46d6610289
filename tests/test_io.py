"""CSV round trip and ingestion rules on made-up rows with awkward text."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from clinicohort.sources.csv import read_csv, read_positional, write_csv
from clinicohort.sources.tables import LABEVENTS


def test_csv_round_trip_is_exact(spark):
    t = dt.datetime(2150, 1, 2, 3, 4, 5, 123456)
    # Made-up lab rows: quotes, commas, line breaks, non-ASCII text, empty versus null text.
    rows = [
        (1, 2, None, 4, 5, "a,b", t, None, ' 98 ', 1.5, "mg/dL", None, 2.0, "abnormal", "STAT", 'say "hi"\nnext line'),
        (2, 2, 3, 4, 5, "", t, t, "<0.1", None, None, 0.1, None, None, None, "Ünïcödé ___"),
    ]
    df = spark.createDataFrame(rows, LABEVENTS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, LABEVENTS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.range(10).selectExpr("id", "concat('line', char(10), id) AS text").coalesce(1)
    write_csv(df, path, rows_per_file=4)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    back = read_positional(spark, path, {0: ("id", "long"), 1: ("text", "string")})
    assert sorted(back.collect()) == sorted(df.collect())


def test_columns_by_position_ignore_header_names(spark, tmp_path):
    # Made-up delivery with repeated header names, and commas, quotes and a line break inside fields.
    (tmp_path / "part.csv").write_text('a,a,b\n7,"x, ""y""\nz",1.5\n8,,NaN\n8,,\n9,"",-2\n')
    got = read_positional(spark, str(tmp_path), {2: ("number", "double"), 0: ("id", "long")}).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1.5, 7), (None, 8), (None, 8), (-2.0, 9)], key=str)
