"""Neighbour search against NumPy brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clinicohort.operators.neighbors import knn, masked_knn


def _points(n=300, seed=0):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(0, 1, (n - 20, 4)), np.repeat(rng.normal(5, 1, (1, 4)), 20, axis=0)])
    cls = rng.integers(0, 2, len(x))
    cls[0] = 2  # a one-row class
    return pd.DataFrame({"rid": np.arange(len(x)) * 7 + 3, "grp": cls, **{f"x{i}": x[:, i] for i in range(4)}})


def _brute(pdf, k, group=True):
    out = {}
    x = pdf[[f"x{i}" for i in range(4)]].to_numpy()
    for i, row in pdf.iterrows():
        mask = (pdf["rid"] != row["rid"]).to_numpy()
        if group:
            mask &= (pdf["grp"] == row["grp"]).to_numpy()
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        cand = pdf.loc[mask, "rid"].to_numpy()
        dd = d[mask]
        order = np.lexsort((cand, dd))[:k]
        out[int(row["rid"])] = [int(c) for c in cand[order]]
    return out


@pytest.mark.parametrize("leaf_rows", [8, 2048])
def test_knn_is_exact(spark, leaf_rows):
    """With many identical rows, and artefacts far outside the usual range."""
    pdf = _points()
    pdf.loc[100:200, ["x0", "x1", "x2", "x3"]] = [0.25, 0.5, 0.0, -1.0]
    pdf.loc[[5, 50], "x1"] = [400.0, -900.0]
    df = spark.createDataFrame(pdf)
    feats = [f"x{i}" for i in range(4)]
    got = knn(df, df, feats, 5, group_col="grp", leaf_rows=leaf_rows).toPandas()
    got = {q: list(g.sort_values("nn_rank")["ckey"]) for q, g in got.groupby("qkey")}
    exp = _brute(pdf, 5)
    for q, nbrs in exp.items():
        assert got.get(q, []) == nbrs, q


def test_masked_knn_uses_jointly_observed_features(spark):
    pdf = _points(60, 1).drop(columns=["grp"])
    rng = np.random.default_rng(3)
    for c in ["x0", "x1", "x2", "x3"]:
        pdf.loc[rng.random(len(pdf)) < 0.2, c] = np.nan
    df = spark.createDataFrame(pdf).withColumn("x0", F.nanvl("x0", F.lit(None)))  # a gap is null or NaN
    feats = [f"x{i}" for i in range(4)]
    got = masked_knn(df, df, feats, 3, leaf_rows=4).toPandas()
    got = {q: list(g.sort_values("nn_rank")["ckey"]) for q, g in got.groupby("qkey")}
    x = pdf[feats].to_numpy()
    for i, q in enumerate(pdf["rid"]):
        both = ~np.isnan(x) & ~np.isnan(x[i])[None, :]
        used = both.sum(axis=1)
        diff = np.where(both, x - np.nan_to_num(x[i])[None, :], 0.0)
        diff = np.where(both, diff, 0.0)
        d = np.sqrt((np.nan_to_num(diff) ** 2).sum(axis=1) * 4 / np.maximum(used, 1))
        ok = (used > 0) & (pdf["rid"].to_numpy() != q)
        cand = pdf["rid"].to_numpy()[ok]
        order = np.lexsort((cand, d[ok]))[:3]
        assert got.get(int(q), []) == [int(c) for c in cand[order]]


def test_approximate_neighbours_are_mostly_right(spark):
    """At least nine of ten neighbours are as near as the exact ones, and their distances are exact."""
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"rid": np.arange(6000), **{f"x{i}": rng.normal(0, 1, 6000) for i in range(4)}})
    df, feats = spark.createDataFrame(pdf), [f"x{i}" for i in range(4)]
    got = knn(df, df, feats, 5, leaf_rows=64, exact=False).toPandas()
    x = pdf[feats].to_numpy()
    assert len(got) == 5 * len(pdf) and not (got["qkey"] == got["ckey"]).any()
    true = np.sqrt(((x[got["qkey"]] - x[got["ckey"]]) ** 2).sum(axis=1))
    assert np.allclose(got["dist"], true)
    limit = np.array([np.partition(np.sqrt(((x - p) ** 2).sum(axis=1)), 5)[5] for p in x])
    assert (got["dist"].to_numpy() <= limit[got["qkey"]] + 1e-9).mean() >= 0.9
