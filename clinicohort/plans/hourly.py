"""Jobs over the hourly monitoring panel: warning scores, metrics, reshaping, scaling and fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicohort import presets
from clinicohort.functions import scores
from clinicohort.functions.values import nan_to_null
from clinicohort.operators import cohorts as cohort_ops
from clinicohort.operators import metrics
from clinicohort.operators import reshape
from clinicohort.operators import stats
from clinicohort.operators.features import minmax_scale, standard_scale
from clinicohort.operators.fill import fill_forward_backward
from clinicohort.plans.common import run_dir, write_table
from clinicohort.sources.tables import Tables


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).hourly_vitals


def scored_hours(panel: DataFrame) -> DataFrame:
    """The panel with warning points, total score and alert flag added."""
    return scores.with_warning_scores(panel, "SBP", "HR", "Resp", "Temp")


def hourly_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_hours(hourly(spark, data_dir)).select(
        "Patient_ID", "Hour", "sbp_points", "hr_points", "resp_points", "temp_points", "score", "alert"
    )


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_hours(hourly(spark, data_dir)).select(
        "SepsisLabel", "score", F.col("alert").cast("int").alias("prediction")
    )


def confusion_matrix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_flagged(spark, data_dir), "SepsisLabel", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_flagged(spark, data_dir), "SepsisLabel", "prediction")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(_flagged(spark, data_dir), "SepsisLabel", "prediction")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = _flagged(spark, data_dir)
    auc = metrics.roc_auc(flagged, "SepsisLabel", "score").first()["auc"]
    auc_flag = metrics.roc_auc(flagged, "SepsisLabel", "prediction").first()["auc"]
    schema = T.StructType([T.StructField("auc", T.DoubleType()), T.StructField("auc_flag", T.DoubleType())])
    return spark.createDataFrame([(auc, auc_flag)], schema)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = _flagged(spark, data_dir).withColumn("p", F.col("score") / F.lit(11.0))
    return metrics.log_loss(flagged, "SepsisLabel", "p")


def extended_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.extended_metrics(_flagged(spark, data_dir), "SepsisLabel", "prediction", "score")


def flatten_hours(spark: SparkSession, data_dir: str, variables=None, out_dir: str | None = None) -> DataFrame:
    """One row per patient, a column per early hour and listed variable (the label is never listed)."""
    variables = [v for v in (variables or presets.WARNING_VITALS) if v != "SepsisLabel"]
    return reshape.flatten_hours(hourly(spark, data_dir), "Patient_ID", "Hour", variables)


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variable's last non-null value per patient, and the ever-positive label."""
    panel = hourly(spark, data_dir)
    out = reshape.last_observation(panel, "Patient_ID", "Hour", presets.HOURLY_DOUBLES, max_columns=["SepsisLabel"])
    return out.withColumn("SepsisLabel", F.col("SepsisLabel").cast("int"))


def unpivot_panel(spark: SparkSession, data_dir: str, hours: int = 10) -> DataFrame:
    panel = hourly(spark, data_dir).filter(F.col("Hour") < hours)
    return reshape.unpivot_panel(panel, ["Patient_ID", "Hour"], presets.HOURLY_DOUBLES + ["SepsisLabel"])


def propagate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = hourly(spark, data_dir).select("Patient_ID", "Hour", "SepsisLabel")
    return cohort_ops.propagate_label(panel, "Patient_ID", "SepsisLabel", "ever_septic").select(
        "Patient_ID", "Hour", "SepsisLabel", "ever_septic"
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.label_conflicts(hourly(spark, data_dir), "Patient_ID", "SepsisLabel", "Hour")


def resolve_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = hourly(spark, data_dir).select("Patient_ID", "Hour", "SepsisLabel")
    return cohort_ops.resolve_conflicts(panel, "Patient_ID", "SepsisLabel", "label").select("Patient_ID", "Hour", "label")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.class_counts(hourly(spark, data_dir), "SepsisLabel", "label")


def fill_global(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Vital columns filled forward then backward over the whole panel in (patient, hour) order."""
    columns = columns or presets.HOURLY_VITALS
    panel = hourly(spark, data_dir).select("Patient_ID", "Hour", *[nan_to_null(c).alias(c) for c in columns])
    return fill_forward_backward(panel, columns, ["Patient_ID", "Hour"]).select("Patient_ID", "Hour", *columns)


def scale_minmax(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    columns = columns or presets.HOURLY_VITALS
    panel = hourly(spark, data_dir).select("Patient_ID", "Hour", *columns)
    return minmax_scale(panel, columns)


def scale_standard(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    columns = columns or presets.HOURLY_VITALS
    panel = hourly(spark, data_dir).select("Patient_ID", "Hour", *columns)
    return standard_scale(panel, columns)


def impute_simple_stats(spark: SparkSession, data_dir: str, strategy: str = "most_frequent",
                        out_dir: str | None = None) -> DataFrame:
    """(variable, strategy, fill_value) for the 34 vital and lab columns and four strategies;
    writes the panel filled with ``strategy``."""
    panel = hourly(spark, data_dir)
    columns = presets.HOURLY_MEASURES
    rows = []
    chosen = None
    for name in stats.STRATEGIES:
        values = stats.fill_values(panel, columns, name)
        rows += [(c, name, None if values[c] is None else float(values[c])) for c in columns]
        if name == strategy:
            chosen = values
    out = run_dir(spark, "impute_simple_stats", out_dir)
    write_table(stats.apply_fill(panel, chosen), f"{out}/filled")
    schema = T.StructType([
        T.StructField("variable", T.StringType()), T.StructField("strategy", T.StringType()),
        T.StructField("fill_value", T.DoubleType()),
    ])
    return write_table(spark.createDataFrame(rows, schema), f"{out}/fill_values")


def approx_median_fill(spark: SparkSession, data_dir: str, accuracy: int = 10000,
                       out_dir: str | None = None) -> DataFrame:
    """Approximate median per column from one sketch pass; writes the filled panel."""
    panel = hourly(spark, data_dir)
    columns = presets.HOURLY_MEASURES
    values = stats.approx_medians(panel, columns, accuracy)
    out = run_dir(spark, "approx_median_fill", out_dir)
    write_table(stats.apply_fill(panel, values), f"{out}/filled")
    schema = T.StructType([T.StructField("variable", T.StringType()), T.StructField("fill_value", T.DoubleType())])
    return spark.createDataFrame([(c, None if values[c] is None else float(values[c])) for c in columns], schema)


def trailing_hour_features(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Mean, least and greatest value of each vital over a patient's last ``hours`` clock hours, and its latest value.

    Rows that share patient and hour are first reduced to one, with the mean of each vital's distinct values.
    """
    vitals = presets.HOURLY_VITALS
    distinct = {v: F.array_sort(F.collect_set(nan_to_null(v))) for v in vitals}
    rows = hourly(spark, data_dir).groupBy("Patient_ID", "Hour").agg(
        *[values.alias(v) for v, values in distinct.items()], F.max("SepsisLabel").cast("int").alias("label")
    )
    mean = lambda v: F.aggregate(v, F.lit(0.0), lambda a, b: a + b) / F.nullif(F.size(v), F.lit(0))
    rows = rows.withColumns({v: mean(F.col(v)) for v in vitals})
    patient = Window.partitionBy("Patient_ID").orderBy("Hour")
    recent, past = patient.rangeBetween(1 - hours, 0), patient.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = []
    for v in vitals:
        columns.append(F.last(v, True).over(past).alias(f"{v}_last"))
        columns += [f(v).over(recent).alias(f"{v}_{name}") for name, f in (("mean", F.avg), ("min", F.min), ("max", F.max))]
    return rows.select("Patient_ID", "Hour", *columns, "label")


def baseline_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel variable's first value per patient, compared between septic and other patients."""
    names = presets.HOURLY_DOUBLES
    first = [F.min(F.when(nan_to_null(v).isNotNull(), F.struct("Hour", F.col(v).alias("value"))))["value"].alias(v) for v in names]
    patients = hourly(spark, data_dir).groupBy("Patient_ID").agg(*first, F.coalesce(F.max("SepsisLabel") == 1, F.lit(False)).alias("septic"))
    long = patients.unpivot(["septic"], names, "variable", "value").where("value is not null")
    by_group = stats.summaries(long, ["variable", "septic"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    parts = ["patients", "mean", "sd", "q1", "median", "q3"]
    side = lambda septic, group: [F.max(F.when(F.col("septic") == septic, F.col(p))).alias(f"{group}_{p}") for p in parts]
    compared = by_group.groupBy("variable").agg(*side(True, "septic"), *side(False, "other"))
    spread = F.sqrt((F.col("septic_sd") * F.col("septic_sd") + F.col("other_sd") * F.col("other_sd")) / 2)
    compared = compared.withColumn("std_difference", (F.col("septic_mean") - F.col("other_mean")) / F.nullif(spread, F.lit(0.0)))
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("septic_patients", "other_patients")}
    return spark.createDataFrame([(v,) for v in names], "variable string").join(compared, "variable", "left").withColumns(counts)


def warning_lead_times(spark: SparkSession, data_dir: str, highest: int = 11) -> DataFrame:
    """For every warning threshold: septic patients warned by the first labelled hour, the lead, and false alarms."""
    hours = scored_hours(hourly(spark, data_dir)).groupBy("Patient_ID", "Hour")
    hours = hours.agg(F.max("score").alias("score"), F.max("SepsisLabel").alias("septic"))
    levels = range(1, highest + 1)
    alarm = lambda t: F.struct(
        F.lit(t).alias("threshold"), F.min(F.when(F.col("score") >= t, F.col("Hour"))).alias("first"), F.count_if(F.col("score") >= t).alias("alarms")
    )
    mark = F.min(F.when(F.col("septic") == 1, F.col("Hour"))).alias("mark")
    patients = hours.groupBy("Patient_ID").agg(mark, F.count("*").alias("hours"), F.array(*map(alarm, levels)).alias("alarms"))
    each = patients.select("mark", "hours", F.inline("alarms"))
    septic, warned = F.col("mark").isNotNull(), F.col("first") <= F.col("mark")
    # Leads are whole hours of a stay, so the exact median counts few distinct values.
    found = each.groupBy("threshold").agg(
        F.count_if(septic).alias("septic_patients"),
        F.count_if(warned).alias("warned_patients"),
        F.percentile(F.when(warned, F.col("mark") - F.col("first")), F.lit(0.5)).alias("median_lead_hours"),
        F.count_if(~septic).alias("other_patients"),
        F.count_if(~septic & F.col("first").isNotNull()).alias("false_alarm_patients"),
        (F.sum(F.when(~septic, F.col("alarms"))) / F.sum(F.when(~septic, F.col("hours")))).alias("false_alarm_share"),
    )
    thresholds = spark.range(1, highest + 1).select(F.col("id").cast("int").alias("threshold"))
    counts = ["septic_patients", "warned_patients", "other_patients", "false_alarm_patients"]
    return thresholds.join(found, "threshold", "left").na.fill(0, counts)
