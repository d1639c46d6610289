"""Hourly-panel modelling jobs: chained imputation, per-patient snapshots with the warning flag,
weighted boosted trees, feature ranking, principal components and the whole early-warning job."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicohort import presets
from clinicohort.functions import scores
from clinicohort.models import training
from clinicohort.operators import cohorts as cohort_ops
from clinicohort.operators import impute, metrics, reshape
from clinicohort.plans.common import run_dir, write_report, write_table
from clinicohort.sources.tables import Tables

FEATURES = presets.HOURLY_MEASURES
WEIGHTS = {0: 4.0, 1: 56.0}


def impute_iterative(spark: SparkSession, data_dir: str, max_rounds: int = 10, out_dir: str | None = None) -> DataFrame:
    """The 34 vital and lab columns imputed by chained regression; writes the panel and a report."""
    out = run_dir(spark, "impute_iterative", out_dir)
    panel = Tables(spark, data_dir).hourly_vitals.select("Patient_ID", "Hour", *FEATURES, "SepsisLabel")
    imputed, rounds, change = impute.iterative_impute(panel, FEATURES, max_rounds=max_rounds)
    written = write_table(imputed.select("Patient_ID", "Hour", *FEATURES, "SepsisLabel"), f"{out}/imputed")
    write_report(spark, f"{out}/report", {"rounds": rounds, "final_change": change})
    return written


def patient_snapshot(panel: DataFrame, columns=FEATURES) -> DataFrame:
    """One row per patient: each column's last non-null value by Hour, the largest label."""
    snap = reshape.last_observation(panel, "Patient_ID", "Hour", list(columns), max_columns=["SepsisLabel"])
    return snap.withColumn("label", F.col("SepsisLabel").cast("int")).drop("SepsisLabel")


def with_mews_flag(snap: DataFrame) -> DataFrame:
    scored = scores.with_warning_scores(snap, "SBP", "HR", "Resp", "Temp", keep_points=False)
    return scored.withColumn("MEWS", F.col("alert").cast("int")).drop("score", "alert")


def split_patients(snap: DataFrame, seed: int = 42, test_size: float = 0.5):
    sides = cohort_ops.split_keys(snap.select("Patient_ID"), ["Patient_ID"], test_size, seed, "patients")
    joined = snap.join(sides, "Patient_ID")
    return joined.filter("side = 'train'").drop("side"), joined.filter("side = 'test'").drop("side")


def _weighted_gbt(train: DataFrame, features, seed: int) -> PipelineModel:
    train = train.withColumn("_w", training.weight_column("label", WEIGHTS))
    return training.fit_gbt(train, features, "label", max_iter=45, max_depth=5, step=0.25, max_bins=21,
                            weight_col="_w", seed=seed)


def fit_weighted_boosted_trees(spark: SparkSession, data_dir: str, seed: int = 42,
                               out_dir: str | None = None) -> DataFrame:
    """Class-weighted boosted trees on per-patient last observations; test-half predictions."""
    out = run_dir(spark, "fit_weighted_boosted_trees", out_dir)
    snap = patient_snapshot(Tables(spark, data_dir).hourly_vitals)
    train, test = split_patients(snap, seed)
    model = _weighted_gbt(train.checkpoint(eager=True), FEATURES, seed)
    model.write().overwrite().save(f"{out}/model")
    scored = training.predictions(model, test)
    return write_table(scored.select("Patient_ID", "label", "prediction", F.col("p1").alias("probability")),
                       f"{out}/predictions")


def rank_feature_importances(spark: SparkSession, data_dir: str, seed: int = 42,
                             out_dir: str | None = None) -> DataFrame:
    """The weighted boosted-tree model's importances over the 34 features, ranked."""
    out = run_dir(spark, "rank_feature_importances", out_dir)
    fit_weighted_boosted_trees(spark, data_dir, seed, out_dir=f"{out}/fit")
    model = PipelineModel.load(f"{out}/fit/model")
    table = training.importance_table(spark, training.importances(model.stages[-1], FEATURES))
    return write_table(training.rank_importances(table), f"{out}/ranked")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the two leading principal components of (HR, Temp, SBP, Resp, MEWS) over
    per-patient last observations, centred; plus the explained variance shares."""
    cols = ["HR", "Temp", "SBP", "Resp"]
    snap = with_mews_flag(patient_snapshot(Tables(spark, data_dir).hourly_vitals, cols)).na.drop(subset=cols)
    names = cols + ["MEWS"]
    snap = snap.withColumn("MEWS", F.col("MEWS").cast("double"))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    row = snap.agg(*[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(names), len(names)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = []
    for k in range(2):
        v = vectors[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    total = float(values.sum()) or 1.0
    rows = [(n, float(comps[0][i]), float(comps[1][i])) for i, n in enumerate(names)]
    rows.append(("explained", float(values[0] / total), float(values[1] / total)))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("pc1", T.DoubleType()),
                           T.StructField("pc2", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def hourly_early_warning_model(spark: SparkSession, data_dir: str, seed: int = 42,
                               out_dir: str | None = None) -> DataFrame:
    """Whole hourly job: labels, chained imputation, flattened first hours, per-patient snapshot with
    the warning flag, weighted boosted trees on a 50/50 patient split, test metrics."""
    out = run_dir(spark, "hourly_early_warning_model", out_dir)
    panel = Tables(spark, data_dir).hourly_vitals
    write_table(reshape.flatten_hours(panel, "Patient_ID", "Hour", presets.HOURLY_DOUBLES), f"{out}/first_hours")
    base = panel.select("Patient_ID", "Hour", *FEATURES, "SepsisLabel")
    imputed, _, _ = impute.iterative_impute(base, FEATURES)
    snap = with_mews_flag(patient_snapshot(imputed))
    snap = write_table(snap, f"{out}/snapshot")
    features = FEATURES + ["MEWS"]
    train, test = split_patients(snap, seed)
    model = _weighted_gbt(train, features, seed)
    model.write().overwrite().save(f"{out}/model")
    scored = training.predictions(model, test).checkpoint(eager=True)
    summary = metrics.binary_metrics(scored, "label", "prediction", with_correct=False)
    auc = metrics.roc_auc(scored, "label", "p1").select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    return write_table(summary.unionByName(auc), f"{out}/metrics")
