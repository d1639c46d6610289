"""Diagnosis decoding and subject labels.

Text labels come from dictionary titles that match a pattern; code labels from billing groups.
The code dictionary is reduced to one flag per code *before* it meets the (growing) diagnosis
facts, so the join carries a boolean instead of titles and the per-subject aggregate stays a
partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicohort import presets
from clinicohort.functions.values import code_number, col, text_matches


def decode_diagnoses(
    diagnoses: DataFrame,
    dictionary: DataFrame,
    code_col: str = "icd_code",
    title_col: str = "long_title",
    subject_col: str = "subject_id",
) -> DataFrame:
    """(subject, title) for each diagnosis row and each dictionary row with exactly its code.

    Codes match as exact strings (case and spaces matter); unknown codes drop out; repeated
    rows on either side multiply.
    """
    facts = diagnoses.select(col(subject_col).alias(subject_col), col(code_col).alias("_code"))
    titles = dictionary.select(col(code_col).alias("_code"), col(title_col).alias(title_col))
    return facts.join(titles, "_code").select(subject_col, title_col)


def title_flags(
    dictionary: DataFrame, pattern: str = presets.DISEASE_PATTERN, code_col: str = "icd_code",
    title_col: str = "long_title",
) -> DataFrame:
    """One row per dictionary code: does any of its titles (any version) match the pattern?"""
    return dictionary.groupBy(col(code_col).alias("_code")).agg(
        F.bool_or(text_matches(title_col, pattern)).alias("_match")
    )


def label_by_text(
    diagnoses: DataFrame,
    dictionary: DataFrame,
    pattern: str = presets.DISEASE_PATTERN,
    label_col: str = "has_disease",
    subject_col: str = "subject_id",
    code_col: str = "icd_code",
    title_col: str = "long_title",
) -> DataFrame:
    """One row per subject with a decoded diagnosis: whether any decoded title matches ``pattern``."""
    flags = title_flags(dictionary, pattern, code_col, title_col)
    facts = diagnoses.select(col(subject_col).alias(subject_col), col(code_col).alias("_code"))
    return (
        facts.join(flags, "_code")
        .groupBy(subject_col)
        .agg(F.bool_or("_match").alias(label_col))
    )


def label_stats(labels: DataFrame, label_col: str = "has_disease") -> DataFrame:
    """Total and positive subject counts of a label table."""
    return labels.agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count_if(F.col(label_col)).alias("positive_subjects"),
    )


def code_labels(
    drgcodes: DataFrame,
    target_codes: Iterable[int] = presets.TARGET_DRG_CODES,
    label_col: str = "code_label",
    subject_col: str = "subject_id",
    code_col: str = "drg_code",
) -> DataFrame:
    """One row per subject with billing rows: does any trimmed code read as a target number?"""
    codes = [float(c) for c in target_codes]
    return drgcodes.groupBy(subject_col).agg(
        F.bool_or(F.coalesce(code_number(code_col).isin(codes), F.lit(False))).alias(label_col)
    )


def label_by_codes(
    snapshot: DataFrame,
    drgcodes: DataFrame,
    target_codes: Iterable[int] = presets.TARGET_DRG_CODES,
    label_col: str = "diagnosis",
    subject_col: str = "subject_id",
    code_col: str = "drg_code",
) -> DataFrame:
    """Add ``label_col`` 1/0 to each snapshot row: 1 when the subject has a target billing code."""
    codes = [float(c) for c in target_codes]
    positives = (
        drgcodes.filter(code_number(code_col).isin(codes))
        .select(col(subject_col).alias(subject_col))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    return snapshot.join(positives, subject_col, "left").withColumn(
        label_col, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")
    ).drop("_hit")


def label_source_agreement(text_labels: DataFrame, code_labels_df: DataFrame,
                           subject_col: str = "subject_id") -> DataFrame:
    """Distinct subjects per (text label, code label) combination; a missing side is NULL."""
    both = text_labels.select(subject_col, F.col("has_disease").alias("text_label")).join(
        code_labels_df.select(subject_col, "code_label"), subject_col, "full"
    )
    return both.groupBy("text_label", "code_label").agg(F.count_distinct(subject_col).alias("subjects"))
