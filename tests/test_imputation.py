"""Chained and ridge imputation against NumPy, and resampled row keys. All readings are made up."""

from __future__ import annotations

import numpy as np

from clinicohort.operators import impute, resample

NAMES = ["a", "b", "c"]


def made_up_panel(rows=300, seed=3):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=rows)
    full = np.column_stack([base * 10 + 100, base * 2 + rng.normal(size=rows) * 0.1, rng.normal(size=rows)])
    holes = full.copy()
    holes[rng.random(full.shape) < 0.2] = np.nan
    return full, holes


def chained(holes, rounds, tolerance=1e-3, alpha=1.0):
    """The same procedure in memory: one column after the other, each from the current others."""
    seen = ~np.isnan(holes)
    mean, scale = np.nanmean(holes, axis=0), np.nanmax(holes, axis=0) - np.nanmin(holes, axis=0)
    x = np.where(seen, (holes - mean) / scale, 0.0)
    for done in range(1, rounds + 1):
        before = x.copy()
        for t in range(x.shape[1]):
            others = np.delete(np.arange(x.shape[1]), t)
            a = np.column_stack([x[:, others], np.ones(len(x))])
            known = a[seen[:, t]]
            beta = np.linalg.solve(known.T @ known + alpha * np.diag([1.0] * len(others) + [0.0]), known.T @ x[seen[:, t], t])
            x[~seen[:, t], t] = a[~seen[:, t]] @ beta
        change = np.abs(x - before).max()
        if change <= tolerance:
            break
    return x * scale + mean, done, change


def test_chained_imputation_takes_columns_in_turn(spark):
    full, holes = made_up_panel()
    rows = [(i, *[None if np.isnan(v) and i % 2 else float(v) for v in r], None) for i, r in enumerate(holes)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, empty double").repartition(3)
    moves = []
    for rounds in (1, 10):
        out, done, change = impute.iterative_impute(df, [*NAMES, "empty"], max_rounds=rounds)
        expected, expected_done, expected_change = chained(holes, rounds)
        got = out.toPandas().sort_values("id")
        assert np.allclose(got[NAMES].to_numpy(float), expected, atol=1e-6)
        assert done == expected_done and abs(change - expected_change) < 1e-9
        assert got["empty"].isna().all()
        moves.append(change)
    assert moves[1] <= 1e-3 < moves[0]
    seen = ~np.isnan(holes)
    assert np.array_equal(got[NAMES].to_numpy(float)[seen], holes[seen])
    gaps = ~seen[:, 0] & seen[:, 1]
    assert np.abs(got["a"].to_numpy()[gaps] - full[gaps, 0]).mean() < 2.0


def test_many_columns_are_fitted_in_few_passes(spark):
    rng = np.random.default_rng(5)
    full = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 14)) + rng.normal(size=(400, 14)) * 0.1
    holes = np.where(rng.random(full.shape) < 0.3, np.nan, full)
    names = [f"v{i}" for i in range(14)]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(holes)], ["id", *names]).repartition(2)
    spark.sparkContext.setJobGroup("chained imputation", "passes of one round")
    try:
        out, _, _ = impute.iterative_impute(df, names, max_rounds=1)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("chained imputation")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 14
    got = out.toPandas().sort_values("id")[names].to_numpy(float)
    assert np.allclose(got, chained(holes, 1)[0], atol=1e-6)


def test_row_keys_stay_unique_at_any_class_ratio(spark):
    rows = [(2**52 + i, float(i), float(i % 3), int(i == 0)) for i in range(60)]
    df = resample.with_row_keys(spark.createDataFrame(rows, "subject_id long, x0 double, x1 double, y int"))
    grown = resample.smote(df, ["x0", "x1"], "y", seed=1)
    assert grown.select("rid", "copy").distinct().count() == grown.count() == 118
    keyed = resample.unique_keys(grown)
    assert keyed.select("rid").distinct().count() == 118 and "copy" not in keyed.columns
    copies = resample.random_oversample(df.drop("is_synthetic"), "y")
    assert copies.select("rid", "copy").distinct().count() == copies.count() == 118
