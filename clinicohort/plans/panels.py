"""Jobs over bedside events, lab events and diagnoses: decoding, labels, panels and warning scores.

Each job takes ``(spark, data_dir)`` plus parameters, reads the tables it needs, writes the tables
its users rely on into a fresh run folder, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicohort import presets
from clinicohort.functions.values import parse_reading
from clinicohort.operators import cohorts as cohort_ops
from clinicohort.operators import diagnoses as dx
from clinicohort.operators import features as feat
from clinicohort.operators import panels as panel_ops
from clinicohort.plans.common import run_dir, write_report, write_table
from clinicohort.sources.tables import Tables

LABELLED_COLUMNS = ["subject_id", "charttime", "heart_rate", "respiratory_rate", "temperature_celsius",
                    "direct_bilirubin", "has_sepsis"]


def text_labels(spark: SparkSession, data_dir: str, pattern: str = presets.DISEASE_PATTERN) -> DataFrame:
    t = Tables(spark, data_dir)
    return dx.label_by_text(t.diagnoses_icd, t.d_icd_diagnoses, pattern)


def decode_diagnoses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(subject_id, long_title) for every diagnosis whose code is in the dictionary."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "decode_diagnoses", out_dir)
    return write_table(dx.decode_diagnoses(t.diagnoses_icd, t.d_icd_diagnoses), f"{out}/decoded")


def label_by_text(spark: SparkSession, data_dir: str, pattern: str = presets.DISEASE_PATTERN,
                  out_dir: str | None = None) -> DataFrame:
    """(subject_id, has_disease): whether any decoded title matches ``pattern``; reports counts."""
    out = run_dir(spark, "label_by_text", out_dir)
    labels = write_table(text_labels(spark, data_dir, pattern), f"{out}/labels")
    stats = dx.label_stats(labels).first()
    write_report(spark, f"{out}/report", {"subjects": stats["subjects"], "positive_subjects": stats["positive_subjects"]})
    return labels


def pivot_measurements(spark: SparkSession, data_dir: str, items=None) -> DataFrame:
    """Vitals panel: value text and unit per chosen item, one row per (subject, charttime)."""
    t = Tables(spark, data_dir)
    return panel_ops.vitals_panel(t.chartevents, items or presets.VITAL_ITEMS)


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    labels = dx.label_by_text(t.diagnoses_icd, t.d_icd_diagnoses)
    return panel_ops.labelled_panel(t.chartevents, labels).select(*LABELLED_COLUMNS)


def attach_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled vitals panel; writes the label table and a cohort count report."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "attach_labels", out_dir)
    labels = write_table(dx.label_by_text(t.diagnoses_icd, t.d_icd_diagnoses), f"{out}/labels")
    panel = write_table(panel_ops.labelled_panel(t.chartevents, labels).select(*LABELLED_COLUMNS), f"{out}/panel")
    write_table(cohort_ops.cohort_stats(panel), f"{out}/report")
    return panel


def build_labelled_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Value-text panel of the chosen items with the text-derived label; writes labels, panel, counts."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "build_labelled_panel", out_dir)
    labels = write_table(dx.label_by_text(t.diagnoses_icd, t.d_icd_diagnoses), f"{out}/labels")
    panel = panel_ops.vitals_panel(t.chartevents, presets.VITAL_ITEMS, with_units=False)
    panel = panel.join(labels.select("subject_id", F.col("has_disease").alias("has_sepsis")), "subject_id", "left")
    cols = ["subject_id", "charttime", *presets.VITAL_ITEMS.values(), "has_sepsis"]
    written = write_table(panel.select(*cols), f"{out}/panel")
    write_table(cohort_ops.cohort_stats(written), f"{out}/report")
    return written


def cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects and rows in total and per label of the labelled vitals panel."""
    return cohort_ops.cohort_stats(labelled_panel(spark, data_dir))


def merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    labels = dx.label_by_text(t.diagnoses_icd, t.d_icd_diagnoses)
    return panel_ops.merged_panel(t.chartevents, t.labevents, labels)


def merge_panels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vitals and lab-dictionary items from both event tables on (subject, charttime), relabelled."""
    out = run_dir(spark, "merge_panels", out_dir)
    merged = write_table(merged_panel(spark, data_dir), f"{out}/merged")
    write_table(cohort_ops.cohort_stats(merged), f"{out}/report")
    return merged


def merge_panels_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and bedside results with the labelled vitals, one value and one unit column per item."""
    t = Tables(spark, data_dir)
    return panel_ops.results_panel(t.chartevents, t.labevents, text_labels(spark, data_dir))


def translate_columns(spark: SparkSession, data_dir: str, targets=None, conversions=None) -> DataFrame:
    """The merged results without units, duplicate measurements folded into one column each.

    By default the first three duplicates are trimmed, and the last, which has no conversion, stays a column of its own."""
    targets = targets or presets.DUPLICATE_RESULTS
    conversions = conversions or {source: F.trim for source in list(presets.DUPLICATE_RESULTS)[:3]}
    merged = merge_panels_exact(spark, data_dir)
    return panel_ops.translate_columns(merged.drop(*[c for c in merged.columns if c.endswith("_valueuom")]), targets, conversions)


def daily_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-warning score per subject and chart day."""
    return panel_ops.daily_warning_scores(Tables(spark, data_dir).chartevents)


def daily_warning_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label (true, false, null): subjects, patient-days and days scoring 5 or more."""
    t = Tables(spark, data_dir)
    daily = panel_ops.daily_warning_scores(t.chartevents)
    labels = dx.label_by_text(t.diagnoses_icd, t.d_icd_diagnoses).withColumnRenamed("has_disease", "label")
    joined = daily.join(labels, "subject_id", "left")
    return joined.groupBy("label").agg(
        F.count_distinct("subject_id").alias("subjects"),
        F.count(F.lit(1)).alias("patient_days"),
        F.count_if("alert").alias("alert_days"),
    )


def latest_features(spark: SparkSession, data_dir: str, items=None, names=None,
                    out_dir: str | None = None) -> DataFrame:
    """Snapshot: one row per subject with the last charted number of each chosen item."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "latest_features", out_dir)
    return write_table(panel_ops.latest_snapshot(t.chartevents, items, names), f"{out}/snapshot")


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.latest_snapshot(Tables(spark, data_dir).chartevents)


def labelled_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return dx.label_by_codes(panel_ops.latest_snapshot(t.chartevents), t.drgcodes)


def label_by_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot with ``diagnosis`` 1 when the subject has a target billing code, else 0."""
    return labelled_snapshot(spark, data_dir)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled snapshot rows whose four features are all present."""
    features = [str(i) for i in presets.SNAPSHOT_ITEMS]
    return labelled_snapshot(spark, data_dir).na.drop(subset=features)


def label_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per (text label, billing-code label) combination."""
    t = Tables(spark, data_dir)
    population = t.diagnoses_icd.select("subject_id").unionByName(t.drgcodes.select("subject_id")).distinct()
    text = dx.label_by_text(t.diagnoses_icd, t.d_icd_diagnoses).select(
        "subject_id", F.col("has_disease").alias("text_label"))
    code = dx.code_labels(t.drgcodes)
    both = population.join(text, "subject_id", "left").join(code, "subject_id", "left")
    return both.groupBy("text_label", "code_label").agg(F.count(F.lit(1)).alias("subjects"))


def map_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return panel_ops.named_readings(t.chartevents, t.labevents, t.d_items)


def normalize_temperature_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.temperature_celsius(Tables(spark, data_dir).chartevents)


def top_subjects(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return cohort_ops.top_subjects(Tables(spark, data_dir).chartevents, k)


def filter_min_records(spark: SparkSession, data_dir: str, min_rows: int = 200) -> DataFrame:
    """Subjects with at least ``min_rows`` vitals-panel rows, with their counts."""
    return cohort_ops.filter_min_records(pivot_measurements(spark, data_dir), min_rows)


def sample_subjects(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    return cohort_ops.sample_subjects(Tables(spark, data_dir).chartevents, n, seed)


def split_by_subject(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return cohort_ops.split_by_subject(Tables(spark, data_dir).chartevents, test_size, seed)


def split_rows(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42,
               salt: str = "row-split") -> DataFrame:
    """Snapshot rows split into train and test with exactly ceil(test_size x rows) test rows."""
    rows = snapshot(spark, data_dir).select("subject_id")
    return cohort_ops.split_keys(rows, ["subject_id"], test_size, seed, salt)


def approx_subject_counts(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per item: exact rows and a HyperLogLog estimate of distinct subjects."""
    events = Tables(spark, data_dir).chartevents
    return events.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("subject_id", rsd).cast("long").alias("subjects"),
    )


def parse_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lab result's text with the number it stands for; placeholders and other text give null."""
    return Tables(spark, data_dir).labevents.select("labevent_id", "value", parse_reading("value").alias("parsed"))


def one_hot_encode(spark: SparkSession, data_dir: str, columns=("priority", "flag")) -> DataFrame:
    """Every lab result with one 0/1 column per observed value of its categorical columns."""
    rows = Tables(spark, data_dir).labevents.select("labevent_id", *columns)
    return feat.one_hot(rows, feat.one_hot_levels(rows, columns))
