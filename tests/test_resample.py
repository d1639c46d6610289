"""Rebalancing laws on the labelled snapshot and on made-up points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clinicohort.operators import resample

FEATURES = ["x0", "x1"]


def _rows(spark, n0=40, n1=9, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(i, float(rng.normal()), float(rng.normal()), 0) for i in range(n0)]
    rows += [(1000 + i, float(rng.normal(3)), float(rng.normal(3)), 1) for i in range(n1)]
    df = spark.createDataFrame(rows, "subject_id long, x0 double, x1 double, diagnosis int")
    return resample.with_row_keys(df)


def test_smote_balances_and_stays_on_segments(spark):
    df = _rows(spark)
    out = resample.smote(df, FEATURES, "diagnosis", seed=1).toPandas()
    counts = out.groupby("diagnosis").size()
    assert counts[0] == counts[1] == 40
    real = out[~out["is_synthetic"]]
    assert len(real) == 49
    minority = real[real["diagnosis"] == 1][FEATURES].to_numpy()
    for _, r in out[out["is_synthetic"]].iterrows():
        p = r[FEATURES].to_numpy(dtype=float)
        # Some pair of real minority points has p on its segment.
        ok = False
        for a in minority:
            for b in minority:
                ab, ap = b - a, p - a
                t = ap @ ab / (ab @ ab) if ab @ ab > 0 else 0.0
                if -1e-9 <= t <= 1 + 1e-9 and np.allclose(a + t * ab, p, atol=1e-7):
                    ok = True
                    break
            if ok:
                break
        assert ok


def test_one_row_class_is_copied(spark):
    df = _rows(spark, n0=5, n1=1)
    out = resample.smote(df, FEATURES, "diagnosis", seed=1).toPandas()
    syn = out[out["is_synthetic"]]
    assert len(syn) == 4
    assert (syn[FEATURES].to_numpy() == out[(~out["is_synthetic"]) & (out["diagnosis"] == 1)][FEATURES].to_numpy()).all()


def test_random_over_and_under_sampling(spark):
    df = _rows(spark).drop("is_synthetic")
    over = resample.random_oversample(df, "diagnosis", 3)
    counts = {r[0]: r[1] for r in over.groupBy("diagnosis").count().collect()}
    assert counts[0] == counts[1] == 40
    under = resample.random_undersample(df, "diagnosis", 3)
    counts = {r[0]: r[1] for r in under.groupBy("diagnosis").count().collect()}
    assert counts[0] == counts[1] == 9
    assert under.select("rid").distinct().count() == 18


def test_tomek_removes_mutual_opposite_pairs(spark):
    rows = [(1, 0.0, 0.0, 0), (2, 0.1, 0.0, 1), (3, 5.0, 5.0, 0), (4, 9.0, 9.0, 1), (5, 9.5, 9.0, 1)]
    df = resample.with_row_keys(spark.createDataFrame(rows, "subject_id long, x0 double, x1 double, diagnosis int"))
    out = resample.tomek_links_removed(df, FEATURES, "diagnosis").select("subject_id").toPandas()
    assert set(out["subject_id"]) == {3, 4, 5}
