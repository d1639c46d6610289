"""Snapshot jobs: latest vitals per subject, billing-code label, imputation, rebalancing, training
with validation stopping, evaluation and scoring of new patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicohort import presets
from clinicohort.functions.values import prediction_text
from clinicohort.models import training
from clinicohort.operators import cohorts as cohort_ops
from clinicohort.operators import impute, resample
from clinicohort.operators.metrics import binary_metrics
from clinicohort.operators.neighbors import knn
from clinicohort.operators.panels import latest_snapshot
from clinicohort.plans.common import run_dir, write_table
from clinicohort.plans.panels import drop_incomplete as complete_snapshot
from clinicohort.plans.panels import labelled_snapshot
from clinicohort.config import checkpoint_dir
from clinicohort.sources.tables import Tables

FEATURES = [str(i) for i in presets.SNAPSHOT_ITEMS]
TARGET = "diagnosis"


def _rows_with_keys(df: DataFrame) -> DataFrame:
    return resample.with_row_keys(df, "subject_id")


def _complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete snapshot rows with keys, written once because resampling reads them many times."""
    checkpoint_dir(spark)
    return _rows_with_keys(complete_snapshot(spark, data_dir)).checkpoint(eager=True)


def _public(df: DataFrame, extra=()) -> DataFrame:
    return df.select(*extra, *FEATURES, F.col(TARGET).cast("int").alias(TARGET), "is_synthetic")


def impute_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled snapshot with feature gaps filled by ridge predictions from the other features."""
    out = run_dir(spark, "impute_features", out_dir)
    snapshot = write_table(labelled_snapshot(spark, data_dir), f"{out}/snapshot")
    imputed = impute.ridge_impute(snapshot, FEATURES, alpha=0.1)
    return write_table(imputed.select("subject_id", *FEATURES, TARGET), f"{out}/imputed")


def _split_holdout(imputed: DataFrame, test_size: float, seed: int) -> tuple[DataFrame, DataFrame]:
    sides = cohort_ops.split_keys(imputed.select("subject_id"), ["subject_id"], test_size, seed, "holdout")
    with_side = imputed.join(sides, "subject_id")
    return with_side.filter("side = 'train'").drop("side"), with_side.filter("side = 'test'").drop("side")


def split_and_oversample(spark: SparkSession, data_dir: str, test_size: float = 0.4, seed: int = 42,
                         out_dir: str | None = None, imputed: DataFrame | None = None) -> DataFrame:
    """Training rows plus SMOTE rows until classes are equal; writes the holdout with all columns."""
    out = run_dir(spark, "split_and_oversample", out_dir)
    imputed = imputed if imputed is not None else impute_features(spark, data_dir, out_dir=f"{out}/impute")
    train, holdout = _split_holdout(imputed, test_size, seed)
    write_table(holdout, f"{out}/holdout")
    balanced = resample.smote(_rows_with_keys(train), FEATURES, TARGET, seed=seed)
    return write_table(_public(balanced), f"{out}/train")


def balance_holdout(spark: SparkSession, data_dir: str, validation_fraction: float = 0.4, seed: int = 42,
                    out_dir: str | None = None, holdout: DataFrame | None = None) -> DataFrame:
    """Holdout split into test and validation parts, each oversampled to equal classes."""
    out = run_dir(spark, "balance_holdout", out_dir)
    if holdout is None:
        split_and_oversample(spark, data_dir, seed=seed, out_dir=f"{out}/split")
        holdout = spark.read.parquet(f"{out}/split/holdout")
    keyed = _rows_with_keys(holdout)
    sides = cohort_ops.split_keys(keyed.select("rid"), ["rid"], validation_fraction, seed, "validation")
    parts = keyed.join(sides, "rid")
    validation = resample.smote(parts.filter("side = 'test'").drop("side"), FEATURES, TARGET, seed=seed)
    test = resample.smote(parts.filter("side = 'train'").drop("side"), FEATURES, TARGET, seed=seed)
    test_t = write_table(_public(test, [F.lit("test").alias("part")]), f"{out}/test")
    val_t = write_table(_public(validation, [F.lit("validation").alias("part")]), f"{out}/validation")
    return test_t.unionByName(val_t)


def train_with_validation(spark: SparkSession, data_dir: str, max_rounds: int = 200, patience: int = 50,
                          seed: int = 42, out_dir: str | None = None, train: DataFrame | None = None,
                          validation: DataFrame | None = None) -> DataFrame:
    """Boosted trees on every non-target column, keeping the round count with the best validation
    AUC (stopping after ``patience`` rounds without gain); saves the model and importances."""
    out = run_dir(spark, "train_with_validation", out_dir)
    if train is None or validation is None:
        train = split_and_oversample(spark, data_dir, seed=seed, out_dir=f"{out}/split")
        holdout = spark.read.parquet(f"{out}/split/holdout")
        parts = balance_holdout(spark, data_dir, seed=seed, out_dir=f"{out}/holdout", holdout=holdout)
        validation = parts.filter("part = 'validation'")
    features = [c for c in train.columns if c not in (TARGET, "is_synthetic", "part")]
    full = training.fit_gbt(train, features, TARGET, max_iter=max_rounds, max_depth=5, step=0.1, seed=seed)
    aucs = training.validation_auc_by_round(full, validation, TARGET)
    best = training.best_round(aucs, patience)
    model = full if best == len(aucs) else training.fit_gbt(train, features, TARGET, max_iter=best, max_depth=5,
                                                            step=0.1, seed=seed)
    model.write().overwrite().save(f"{out}/model")
    table = training.importance_table(spark, training.importances(model.stages[-1], features))
    return write_table(table, f"{out}/importances")


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         test: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Accuracy, precision, recall and F1 (class 1) of a saved model on the test part."""
    out = run_dir(spark, "evaluate_saved_model", out_dir)
    if model_path is None or test is None:
        train_with_validation(spark, data_dir, out_dir=f"{out}/train")
        model_path = f"{out}/train/model"
        test = spark.read.parquet(f"{out}/train/holdout/test")
    model = PipelineModel.load(model_path)
    scored = training.predictions(model, test)
    metrics = binary_metrics(scored, TARGET, "prediction", with_correct=False)
    return write_table(metrics, f"{out}/metrics")


def snapshot_to_validated_model(spark: SparkSession, data_dir: str, seed: int = 42,
                                out_dir: str | None = None) -> DataFrame:
    """Whole snapshot job, from bedside events to test metrics; every stage's table is written."""
    out = run_dir(spark, "snapshot_to_validated_model", out_dir)
    t = Tables(spark, data_dir)
    write_table(latest_snapshot(t.chartevents), f"{out}/snapshot")
    imputed = impute_features(spark, data_dir, out_dir=f"{out}/impute")
    train = split_and_oversample(spark, data_dir, seed=seed, out_dir=f"{out}/split", imputed=imputed)
    holdout = spark.read.parquet(f"{out}/split/holdout")
    parts = balance_holdout(spark, data_dir, 0.5, seed, out_dir=f"{out}/holdout", holdout=holdout)
    validation = parts.filter("part = 'validation'").drop("part")
    test = parts.filter("part = 'test'").drop("part")
    train_with_validation(spark, data_dir, seed=seed, out_dir=f"{out}/train", train=train, validation=validation)
    return evaluate_saved_model(spark, data_dir, model_path=f"{out}/train/model", test=test,
                                out_dir=f"{out}/evaluate")


def score_snapshot(model: PipelineModel, snap: DataFrame) -> DataFrame:
    """Class and reading text per subject; missing features become the sentinel before scoring."""
    filled = snap.na.fill(presets.MISSING_SENTINEL, subset=FEATURES)
    scored = training.predictions(model, filled)
    return scored.select("subject_id", "prediction", prediction_text("prediction").alias("diagnosis_text"))


def score_new_patients(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Score every subject's latest four vitals with a saved model (trained here when none is given)."""
    out = run_dir(spark, "score_new_patients", out_dir)
    if model_path is None:
        snapshot_to_validated_model(spark, data_dir, out_dir=f"{out}/model_job")
        model_path = f"{out}/model_job/train/model"
    model = PipelineModel.load(model_path)
    snap = latest_snapshot(Tables(spark, data_dir).chartevents)
    return write_table(score_snapshot(model, snap), f"{out}/scored")


def impute_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Snapshot with each gap filled by the mean of that feature over the k nearest subjects having it."""
    snap = latest_snapshot(Tables(spark, data_dir).chartevents)
    return impute.knn_impute(snap, FEATURES, k).select("subject_id", *FEATURES)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_snapshot(spark, data_dir)


def oversample_random(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = _complete_rows(spark, data_dir).drop("is_synthetic")
    out = resample.random_oversample(rows, TARGET, seed)
    return out.select("subject_id", *FEATURES, TARGET, "is_synthetic")


def undersample_random(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = _complete_rows(spark, data_dir).drop("is_synthetic")
    return resample.random_undersample(rows, TARGET, seed).select("subject_id", *FEATURES, TARGET)


def oversample_adasyn(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = _complete_rows(spark, data_dir)
    return _public(resample.adasyn(rows, FEATURES, TARGET, seed))


def resample_smote_enn(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = _complete_rows(spark, data_dir)
    over = resample.smote(rows, FEATURES, TARGET, seed).checkpoint(eager=True)
    return _public(resample.edited_nearest_neighbours(over, FEATURES, TARGET, k=3))


def resample_smote_tomek(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = _complete_rows(spark, data_dir)
    over = resample.smote(rows, FEATURES, TARGET, seed).checkpoint(eager=True)
    return _public(resample.tomek_links_removed(over, FEATURES, TARGET))


def approx_neighbour_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """SMOTE for very large snapshots: neighbours are searched in a row's own part of space and in those close by."""
    return _public(resample.smote(_complete_rows(spark, data_dir), FEATURES, TARGET, seed, salt="approx", exact=False))


def approx_neighbour_oversample_bounds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                                       out_dir: str | None = None) -> DataFrame:
    """The approximate neighbours that synthetic rows are built from, with their exact distances.

    One row per subject of the smaller class and neighbour; none if both classes have equally many subjects or
    one has none. Also writes the snapshot oversampled with these neighbours."""
    out = run_dir(spark, "approx_neighbour_oversample_bounds", out_dir)
    rows = _complete_rows(spark, data_dir)
    sizes = resample.class_sizes(rows, TARGET)
    uneven = len(sizes) == 2 and len(set(sizes.values())) == 2
    smaller = rows.where(F.col(TARGET) == min(sizes, key=sizes.get)) if uneven else rows.limit(0)
    near = knn(smaller, smaller, FEATURES, k, exact=False)
    near = write_table(near, f"{out}/neighbours")
    write_table(_public(resample.smote(rows, FEATURES, TARGET, seed, k, neighbours=near)), f"{out}/oversampled")
    return near.select(F.col("qkey").alias("subject_id"), F.col("ckey").alias("neighbour_id"),
                       F.col("nn_rank").cast("int").alias("rank"), F.col("dist").alias("distance"))


#: Readings of two patients, in the order of ``FEATURES``.
ENTERED = ((120.0, 99.0, 20.0, 36.8), (None, 70.0, 17.0, None))


def score_entered(model: PipelineModel, records: Sequence[Sequence[float | None]], features: Sequence[str]) -> DataFrame:
    """Class and reading text of records typed in as plain values, one row per record, numbered from 1.

    Missing and NaN values are shown as null and become the sentinel before scoring, as in training."""
    spark = SparkSession.active()
    schema = "record int, " + ", ".join(f"`{f}` double" for f in features)
    clean = [(n, *[None if v is None or v != v else float(v) for v in r]) for n, r in enumerate(records, start=1)]
    entered = spark.createDataFrame(clean, schema)
    scored = training.predictions(model, entered.na.fill(presets.MISSING_SENTINEL, subset=list(features)))
    scored = scored.select("record", "prediction", prediction_text("prediction").alias("diagnosis_text"))
    return entered.join(scored, "record")


def score_entered_records(spark: SparkSession, data_dir: str, records: Sequence[Sequence[float | None]] = ENTERED,
                          model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score typed-in vital signs with a saved model (trained here when none is given)."""
    out = run_dir(spark, "score_entered_records", out_dir)
    if model_path is None:
        snapshot_to_validated_model(spark, data_dir, out_dir=f"{out}/model_job")
        model_path = f"{out}/model_job/train/model"
    return write_table(score_entered(PipelineModel.load(model_path), records, FEATURES), f"{out}/scored")
