"""Text to numbers, fill values and encodings on hand-worked cells."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from clinicohort.functions.values import code_number, parse_number, parse_reading
from clinicohort.operators import features, metrics


def test_only_decimal_text_is_a_number(spark):
    cells = {
        " 98.6 ": 98.6, "\t7\n": 7.0, "-.5": -0.5, "1e2": 100.0, "3.": 3.0, "98.6F": None, "870d": None, "NaN": None,
        "inf": None, "": None, ".": None, ">60": None, "2+": None, None: None,
    }
    df = spark.createDataFrame([(c,) for c in cells], "value string")
    for parse in (parse_number, code_number, parse_reading):
        assert {r[0]: r[1] for r in df.select("value", parse("value")).collect()} == cells
    special = spark.createDataFrame([("<0.1",), (" <0.1 ",), ("___",), ("-",)], "value string")
    assert [r[0] for r in special.select(parse_reading("value")).collect()] == [0.0, 0.0, None, None]


def test_any_number_of_levels_is_encoded(spark):
    df = spark.range(5000).select(F.concat(F.lit("v"), F.col("id")).alias("ward")).union(spark.sql("SELECT CAST(NULL AS STRING)"))
    stages, vectors = features.one_hot_stages(["ward"])
    rows = Pipeline(stages=stages).fit(df).transform(df).select("ward", *vectors).collect()
    assert {r[1].size for r in rows} == {5000}
    assert all(r[1].numNonzeros() == (r[0] is not None) for r in rows)
    assert len({r[1].indices[0] for r in rows if r[0]}) == 5000
    assert len(features.one_hot_levels(df, ["ward"])["ward"]) == 5000


def test_auc_of_hand_worked_scores(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()[0] == pytest.approx(2.5 / 4)
