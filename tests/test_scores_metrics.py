"""Warning-score bands at every boundary, and metrics on hand-counted predictions."""

from __future__ import annotations

import numpy as np
import pytest

from clinicohort.functions import scores
from clinicohort.operators import metrics

SBP = [(70.9, 3), (71, 2), (80, 2), (80.1, 1), (100, 1), (100.1, 0), (199, 0), (199.1, 2)]
HR = [(40.9, 2), (41, 1), (50, 1), (50.1, 0), (100, 0), (100.1, 1), (110, 1), (110.1, 2), (129, 2), (129.1, 3)]
RESP = [(8.9, 2), (9, 0), (14, 0), (14.1, 1), (20, 1), (20.1, 2), (29, 2), (29.1, 3)]
TEMP = [(34.9, 2), (35, 0), (38.4, 0), (38.5, 2)]


@pytest.mark.parametrize("fn,cases", [
    (scores.systolic_points, SBP), (scores.heart_rate_points, HR),
    (scores.respiration_points, RESP), (scores.temperature_points, TEMP),
])
def test_bands(spark, fn, cases):
    df = spark.createDataFrame([(float(v),) for v, _ in cases] + [(None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(fn("v")).collect()]
    assert got == [p for _, p in cases] + [None, None]


def test_total_and_alert(spark):
    df = spark.createDataFrame([(70.0, 130.0, 30.0, 39.0), (None, None, None, None), (90.0, 45.0, 25.0, 36.0)],
                               "sbp double, hr double, rr double, t double")
    out = scores.with_warning_scores(df, "sbp", "hr", "rr", "t").select("score", "alert").collect()
    assert [(r[0], r[1]) for r in out] == [(11, True), (0, False), (4, False)]


def test_binary_metrics_and_confusion(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "y int, p int")
    m = {r["metric"]: r["value"] for r in metrics.binary_metrics(df, "y", "p").collect()}
    assert m["accuracy"] == pytest.approx(0.7) and m["correct"] == 7
    assert m["precision"] == pytest.approx(0.6) and m["recall"] == pytest.approx(0.75)
    assert m["f1"] == pytest.approx(2 * 0.6 * 0.75 / 1.35)
    cm = {(r[0], r[1]): r[2] for r in metrics.confusion_counts(df, "y", "p").collect()}
    assert cm == {(1, 1): 3, (1, 0): 1, (0, 1): 2, (0, 0): 4}


def test_no_predicted_positives_gives_zero(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "y int, p int")
    m = {r["metric"]: r["value"] for r in metrics.binary_metrics(df, "y", "p").collect()}
    assert m["precision"] == 0.0 and m["f1"] == 0.0


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] == pytest.approx((1 + 0.5 + 1 + 1) / 4)


def test_ranking_metrics_over_many_distinct_scores(spark):
    """Against all pairs and all thresholds, with ties and a score that many rows share."""
    rng = np.random.default_rng(5)
    s = np.where(rng.random(900) < 0.3, 0.5, rng.random(900).round(2))
    y = (rng.random(900) < s).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double")
    above = np.sign(s[y == 1][:, None] - s[y == 0][None, :])
    assert metrics.roc_auc(df, "y", "s").first()["auc"] == pytest.approx((above + 1).mean() / 2)
    expected = sum(((s == t) & (y == 1)).sum() / y.sum() * y[s >= t].mean() for t in np.unique(s))
    assert metrics.average_precision(df, "y", "s").first()[0] == pytest.approx(expected)
    one_class = df.where("y = 1")
    assert metrics.roc_auc(one_class, "y", "s").first()["auc"] is None
    assert metrics.average_precision(df.where("y = 0"), "y", "s").first()[0] == 0.0
