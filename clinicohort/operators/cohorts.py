"""Cohort building: sampling controls, matching, splitting, counting and label hygiene.

Subject-level decisions are made on per-subject summaries (one row per subject, built with
partial aggregation) and applied to the rows with semi joins, so subject ids never travel to the
driver. Exact-size random choices use ``rank_by_draw``; data-dependent top-k uses ``exact_rank``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicohort.functions.values import col
from clinicohort.operators.ranking import exact_rank, rank_by_draw


def _label_is(label_col: str, value: int):
    return col(label_col).cast("int") == F.lit(value)


def balance_subjects(
    panel: DataFrame,
    n_controls: int = 50000,
    seed: int = 42,
    label_col: str = "has_sepsis",
    subject_col: str = "subject_id",
) -> DataFrame:
    """All positive rows plus every row of ``min(n_controls, negatives)`` negative subjects drawn
    uniformly without replacement by the seed. Unlabelled rows never appear; each row at most once."""
    positives = panel.filter(_label_is(label_col, 1))
    negatives = panel.filter(_label_is(label_col, 0))
    controls = rank_by_draw(negatives.select(subject_col).distinct(), [subject_col], seed, "controls")
    chosen = controls.filter(F.col("draw_rank") <= n_controls).select(subject_col)
    # A subject carrying both labels contributes its negative rows only when not already positive.
    picked = negatives.join(chosen, subject_col, "left_semi")
    return positives.unionByName(picked)


def filter_min_records(panel: DataFrame, min_rows: int, subject_col: str = "subject_id") -> DataFrame:
    """(subject, rows) for subjects with at least ``min_rows`` rows."""
    return panel.groupBy(subject_col).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= min_rows)


def keep_subjects_with_rows(panel: DataFrame, min_rows: int, subject_col: str = "subject_id") -> DataFrame:
    """The rows of subjects that have at least ``min_rows`` rows."""
    return panel.join(filter_min_records(panel, min_rows, subject_col).select(subject_col), subject_col, "left_semi")


def top_subjects(events: DataFrame, k: int = 10, subject_col: str = "subject_id") -> DataFrame:
    """The ``k`` subjects with the most rows (ties by smaller id), with count and rank 1..k.

    ``k`` is a small report size: ``orderBy().limit()`` keeps a top-k per partition and merges them.
    """
    counts = events.groupBy(subject_col).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc(subject_col)).limit(k)
    order = Window.orderBy(F.desc("rows"), F.asc(subject_col))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def match_top_controls(panel: DataFrame, label_col: str = "has_sepsis", subject_col: str = "subject_id") -> DataFrame:
    """Positive rows plus the rows of the k negative subjects with the most rows (ties by smaller id),
    k being the number of positive subjects. ``k`` comes from the data, so the ranking is exact
    and distributed rather than a driver-side top-k."""
    positives = panel.filter(_label_is(label_col, 1))
    negatives = panel.filter(_label_is(label_col, 0))
    k = positives.agg(F.count_distinct(subject_col).alias("k")).first()["k"]
    counts = negatives.groupBy(subject_col).agg(F.count(F.lit(1)).alias("rows"))
    ranked = exact_rank(counts, [F.desc("rows"), F.asc(subject_col)], rank_col="rank")
    chosen = ranked.filter(F.col("rank") <= k).select(subject_col)
    return positives.unionByName(negatives.join(chosen, subject_col, "left_semi"))


def sample_subjects(subjects: DataFrame, n: int = 50, seed: int = 42, subject_col: str = "subject_id") -> DataFrame:
    """Exactly ``min(n, population)`` distinct subjects, uniformly without replacement by the seed."""
    distinct = subjects.select(subject_col).distinct()
    return rank_by_draw(distinct, [subject_col], seed, "sample").filter(F.col("draw_rank") <= n).select(subject_col)


def split_keys(keys: DataFrame, key_cols: Sequence[str], test_size: float = 0.2, seed: int = 42,
               salt: str = "split", side_col: str = "side") -> DataFrame:
    """Each key row gets 'test' (exactly ceil(test_size x keys) of them, chosen by the seed) or 'train'."""
    n_test = test_count(keys.count(), test_size)
    ranked = rank_by_draw(keys, key_cols, seed, salt, rank_col="_r")
    return ranked.withColumn(side_col, F.when(F.col("_r") <= n_test, "test").otherwise("train")).drop("_r")


def test_count(total: int, test_size: float) -> int:
    """ceil(test_size x total), guarding against floating-point noise."""
    return int(math.ceil(total * test_size - 1e-9))


def split_by_subject(rows: DataFrame, test_size: float = 0.2, seed: int = 42, subject_col: str = "subject_id",
                     salt: str = "subject-split") -> DataFrame:
    """(subject, side) with no subject on both sides; exactly ceil(test_size x subjects) test subjects."""
    return split_keys(rows.select(subject_col).distinct(), [subject_col], test_size, seed, salt)


def cohort_stats(panel: DataFrame, label_col: str = "has_sepsis", subject_col: str = "subject_id") -> DataFrame:
    """Distinct subjects and rows in total and per label value (true, false, null)."""
    per_subject = panel.groupBy(subject_col, label_col).agg(F.count(F.lit(1)).alias("n"))
    lab = F.col(label_col)
    return per_subject.agg(
        F.count_distinct(subject_col).alias("subjects"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(lab).alias("positive_subjects"),
        F.coalesce(F.sum(F.when(lab, F.col("n"))), F.lit(0)).cast("long").alias("positive_rows"),
        F.count_if(~lab).alias("negative_subjects"),
        F.coalesce(F.sum(F.when(~lab, F.col("n"))), F.lit(0)).cast("long").alias("negative_rows"),
        F.count_if(lab.isNull()).alias("unlabelled_subjects"),
        F.coalesce(F.sum(F.when(lab.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("unlabelled_rows"),
    )


def class_counts(df: DataFrame, label_col: str, out_label: str = "label") -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = df.groupBy(col(label_col).alias(out_label)).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy(F.lit(1))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(total))


def propagate_label(panel: DataFrame, key: str, label_col: str, out_col: str) -> DataFrame:
    """Every row gets the largest label of its key ("ever positive").

    Computed as a per-key aggregate joined back, which AQE can split when one key is hot.
    """
    per_key = panel.groupBy(key).agg(F.max(label_col).cast("int").alias(out_col))
    return panel.join(per_key, key, "left")


def label_conflicts(panel: DataFrame, key: str, label_col: str, hour_col: str) -> DataFrame:
    """Keys with both labels: rows per label and the first positive hour."""
    lab = col(label_col)
    per_key = panel.groupBy(key).agg(
        F.count_if(lab == 0).alias("rows_0"),
        F.count_if(lab == 1).alias("rows_1"),
        F.min(F.when(lab == 1, col(hour_col))).alias("first_positive_hour"),
    )
    return per_key.filter((F.col("rows_0") > 0) & (F.col("rows_1") > 0))


def resolve_conflicts(panel: DataFrame, key: str, label_col: str, out_col: str = "label") -> DataFrame:
    """Every row gets the smallest label of its key; null labels stay null and never conflict."""
    per_key = panel.groupBy(key).agg(F.min(label_col).alias("_min"))
    joined = panel.join(per_key, key, "left")
    return joined.withColumn(out_col, F.when(col(label_col).isNotNull(), F.col("_min"))).drop("_min")
