"""Exact-size random choices, ranks and splits: counts, disjointness, reproducibility."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clinicohort.operators import cohorts
from clinicohort.operators.ranking import exact_rank, rank_by_draw


def test_rank_by_draw_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = rank_by_draw(df.repartition(3), ["k"], 7, "t").select("k", "draw_rank").toPandas()
    b = rank_by_draw(df.repartition(11), ["k"], 7, "t").select("k", "draw_rank").toPandas()
    assert sorted(a["draw_rank"]) == list(range(1, 5001))
    assert a.sort_values("k")["draw_rank"].tolist() == b.sort_values("k")["draw_rank"].tolist()


def test_exact_rank_follows_the_order(spark):
    # A third of the rows share one count: a hot value split over partitions.
    df = spark.range(0, 3000).select(F.col("id").alias("s"), F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 17).alias("n"))
    got = exact_rank(df, [F.desc("n"), F.asc("s")], num_partitions=6).toPandas()
    exp = got.sort_values(["n", "s"], ascending=[False, True])["s"].tolist()
    assert got.sort_values("rank")["s"].tolist() == exp
    assert sorted(got["rank"]) == list(range(1, 3001))


def test_split_by_subject_exact_and_disjoint(spark, small_dir):
    from clinicohort.plans.panels import split_by_subject

    sides = split_by_subject(spark, small_dir, 0.2, 42).toPandas()
    n = len(sides)
    assert sides["subject_id"].is_unique
    assert (sides["side"] == "test").sum() == math.ceil(0.2 * n)
    again = split_by_subject(spark, small_dir, 0.2, 42).toPandas()
    assert sides.sort_values("subject_id")["side"].tolist() == again.sort_values("subject_id")["side"].tolist()


def test_sample_subjects_exact(spark, small_dir):
    from clinicohort.plans.panels import sample_subjects

    got = sample_subjects(spark, small_dir, 50, 3).toPandas()
    assert len(got) == 50 and got["subject_id"].is_unique
    everyone = sample_subjects(spark, small_dir, 10**6, 3).toPandas()
    assert everyone["subject_id"].is_unique and set(got["subject_id"]) < set(everyone["subject_id"])


def test_balance_keeps_all_positives_and_n_controls(spark):
    # Made-up panel: subjects 0-9 positive, 10-39 negative, 40-44 unlabelled.
    rows = [(s, t, True if s < 10 else (False if s < 40 else None)) for s in range(45) for t in range(3)]
    panel = spark.createDataFrame(rows, "subject_id long, t long, has_sepsis boolean")
    out = cohorts.balance_subjects(panel, 7, 1).toPandas()
    assert set(out.loc[out["has_sepsis"], "subject_id"]) == set(range(10))
    assert out.loc[~out["has_sepsis"], "subject_id"].nunique() == 7
    assert out["has_sepsis"].notna().all()
    assert len(out.drop_duplicates()) == len(out)
    everyone = cohorts.balance_subjects(panel, 1000, 1).count()
    assert everyone == 40 * 3


def test_match_top_controls_ties_by_smaller_id(spark):
    rows = [(1, 0, True), (2, 0, True)] + [(s, t, False) for s, n in [(10, 3), (11, 5), (12, 5), (13, 1)] for t in range(n)]
    panel = spark.createDataFrame(rows, "subject_id long, t long, has_sepsis boolean")
    out = cohorts.match_top_controls(panel).toPandas()
    assert set(out.loc[~out["has_sepsis"], "subject_id"]) == {11, 12}
