"""Classification metrics computed as Spark aggregates over (label, prediction, score) rows.

Every metric is one aggregate pass (or a pass over the table of distinct scores); nothing but the
final numbers reaches the driver. Undefined ratios (zero denominators) are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicohort.functions.values import col
from clinicohort.operators.ranking import with_totals_before


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f(p, r, beta2: float = 1.0):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise((1 + beta2) * p * r / (beta2 * p + r))


def confusion_counts(df: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1),
                     actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """Rows per (actual, predicted) over the class grid, 0 for empty cells."""
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(a, p) for a in classes for p in classes],
        T.StructType([T.StructField(actual_col, T.IntegerType()), T.StructField(predicted_col, T.IntegerType())]),
    )
    counts = df.groupBy(
        col(label).cast("int").alias(actual_col), col(prediction).cast("int").alias(predicted_col)
    ).agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, [actual_col, predicted_col], "left").select(
        actual_col, predicted_col, F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def _binary_counts(df: DataFrame, label: str, prediction: str, positive: int = 1):
    y = col(label).cast("int")
    p = col(prediction).cast("int")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("correct"),
        F.count_if((y == positive) & (p == positive)).alias("tp"),
        F.count_if((y != positive) & (p == positive)).alias("fp"),
        F.count_if((y == positive) & (p != positive)).alias("fn"),
        F.count_if((y != positive) & (p != positive)).alias("tn"),
    )


def binary_metrics(df: DataFrame, label: str, prediction: str, positive: int = 1,
                   with_correct: bool = True) -> DataFrame:
    """(metric, value) rows: accuracy, correct (as double), precision, recall and f1 of ``positive``."""
    c = _binary_counts(df, label, prediction, positive)
    c = c.select(
        _ratio(F.col("correct"), F.col("n")).alias("accuracy"),
        F.col("correct").cast("double").alias("correct"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    ).withColumn("f1", _f(F.col("precision"), F.col("recall")))
    names = ["accuracy", "correct", "precision", "recall", "f1"] if with_correct else [
        "accuracy", "precision", "recall", "f1"]
    return c.unpivot([], names, "metric", "value")


def classification_report(df: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1),
                          name_col: str = "name") -> DataFrame:
    """Per-class precision, recall, f1, support; an 'accuracy' row; macro and weighted averages."""
    y = col(label).cast("int")
    p = col(prediction).cast("int")
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(y == p).alias("correct")]
    for k in classes:
        aggs += [
            F.count_if((y == k) & (p == k)).alias(f"tp{k}"),
            F.count_if(p == k).alias(f"pp{k}"),
            F.count_if(y == k).alias(f"s{k}"),
        ]
    c = df.agg(*aggs)
    rows = []
    for k in classes:
        prec = _ratio(F.col(f"tp{k}"), F.col(f"pp{k}"))
        rec = _ratio(F.col(f"tp{k}"), F.col(f"s{k}"))
        rows.append(c.select(
            F.lit(str(k)).alias(name_col), prec.alias("precision"), rec.alias("recall"),
            _f(prec, rec).alias("f1"), F.col(f"s{k}").cast("long").alias("support"),
        ))
    per_class = rows[0]
    for r in rows[1:]:
        per_class = per_class.unionByName(r)
    acc = c.select(
        F.lit("accuracy").alias(name_col), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), _ratio(F.col("correct"), F.col("n")).alias("f1"),
        F.col("n").cast("long").alias("support"),
    )
    avgs = per_class.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").cast("long").alias("support"),
    )
    macro = avgs.select(F.lit("macro avg").alias(name_col), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = avgs.select(F.lit("weighted avg").alias(name_col), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    return per_class.unionByName(acc).unionByName(macro).unionByName(weighted)


def per_class_report(df: DataFrame, label: str, prediction: str, with_accuracy: bool = False) -> DataFrame:
    """Per class present among the labels: precision, recall, f1 and support (label -1: accuracy)."""
    y = col(label).cast("int")
    p = col(prediction).cast("int")
    per_label = df.groupBy(y.alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(y == p).alias("tp")
    )
    per_pred = df.groupBy(p.alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    joined = per_label.join(per_pred, "label", "left")
    prec = _ratio(F.col("tp"), F.coalesce(F.col("predicted"), F.lit(0)))
    rec = _ratio(F.col("tp"), F.col("support"))
    out = joined.select(
        F.col("label").cast("int").alias("label"), prec.alias("precision"), rec.alias("recall"),
        _f(prec, rec).alias("f1"), F.col("support").cast("long").alias("support"),
    )
    if with_accuracy:
        acc = df.agg(_ratio(F.count_if(y == p), F.count(F.lit(1))).alias("a"), F.count(F.lit(1)).alias("n"))
        out = out.unionByName(acc.select(
            F.lit(-1).alias("label"), F.col("a").alias("precision"), F.col("a").alias("recall"),
            F.col("a").alias("f1"), F.col("n").cast("long").alias("support"),
        ))
    return out


def _score_table(df: DataFrame, label: str, score: str, positive: int = 1) -> DataFrame:
    """One row per distinct score: positives and negatives with that score."""
    y = col(label).cast("int")
    return df.groupBy(col(score).cast("double").alias("s")).agg(
        F.count_if(y == positive).alias("pos"), F.count_if(y != positive).alias("neg")
    )


def roc_auc(df: DataFrame, label: str, score: str, positive: int = 1) -> DataFrame:
    """P(score of a random positive > that of a random negative), ties counting one half; NULL when
    a class is absent. Works on the table of distinct scores, one row each."""
    return area_under_curve(_score_table(df, label, score, positive))


def area_under_curve(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``auc`` of each ``by`` group, from one row per distinct score ``s`` with its counts ``pos`` and ``neg``."""
    ranked = with_totals_before(table, F.col("s"), ["neg"], by)
    won = F.sum(F.col("pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("neg")))
    return ranked.groupBy(*by).agg(F.try_divide(won, F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))


def average_precision(df: DataFrame, label: str, score: str, positive: int = 1) -> DataFrame:
    """Sum over distinct thresholds, high to low, of (R_t - R_prev) * P_t."""
    ranked = with_totals_before(_score_table(df, label, score, positive), F.desc("s"), ["pos", "neg"])
    found = F.col("pos_before") + F.col("pos")
    precision = found / (found + F.col("neg_before") + F.col("neg"))
    mean = F.try_divide(F.sum(F.col("pos") * precision), F.sum("pos").cast("double"))
    return ranked.agg(F.coalesce(mean, F.lit(0.0)).alias("average_precision"))


def log_loss(df: DataFrame, label: str, probability: str | F.Column, eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(col(probability).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = col(label).cast("int")
    return df.agg(F.avg(F.when(y == 1, -F.log(p)).otherwise(-F.log(1 - p))).alias("log_loss"))


def extended_metrics(df: DataFrame, label: str, prediction: str, score: str, positive: int = 1) -> DataFrame:
    """(metric, value): f2, f3, balanced_accuracy and average_precision."""
    c = _binary_counts(df, label, prediction, positive)
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    spec = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    base = c.select(
        _f(p, r, 4.0).alias("f2"), _f(p, r, 9.0).alias("f3"), ((r + spec) / 2).alias("balanced_accuracy")
    )
    ap = average_precision(df, label, score, positive)
    return base.unpivot([], ["f2", "f3", "balanced_accuracy"], "metric", "value").unionByName(
        ap.unpivot([], ["average_precision"], "metric", "value")
    )
