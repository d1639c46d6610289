"""Class rebalancing: random over- and under-sampling, SMOTE, ADASYN, SMOTE+ENN and SMOTE+Tomek.

Rows carry a long row key ``rid`` (``with_row_keys``). Every random choice is a seeded digest of
the row key, so results do not depend on partitioning. Quotas are assigned per row and expanded
with ``explode(sequence(...))``; neighbours come from ``neighbors.knn``; synthetic rows are built
as Column arithmetic ``x + u * (neighbour - x)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicohort.functions.random import uniform
from clinicohort.operators.neighbors import knn
from clinicohort.operators.ranking import exact_rank, rank_by_draw

def with_row_keys(df: DataFrame, key_col: str = "subject_id") -> DataFrame:
    """Add ``rid`` (``key_col`` as a long) and ``is_synthetic`` false."""
    return df.withColumns({"rid": F.col(key_col).cast("long"), "is_synthetic": F.lit(False)})


def unique_keys(df: DataFrame) -> DataFrame:
    """Replace the two-part key (``rid``, ``copy``) of resampled rows by their rank in that order."""
    if "copy" not in df.columns:
        return df
    ranked = exact_rank(df, [F.asc("rid"), F.asc("copy")], rank_col="_row")
    return ranked.withColumn("rid", F.col("_row").cast("long")).drop("_row", "copy").checkpoint(eager=True)


def class_sizes(df: DataFrame, target: str) -> dict[int, int]:
    return {int(r[target]): int(r["n"]) for r in df.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}


def _expand(quota_rows: DataFrame, quota_col: str = "quota") -> DataFrame:
    """One row per (rid, j) for j in 1..quota."""
    return quota_rows.filter(F.col(quota_col) > 0).withColumn(
        "j", F.explode(F.sequence(F.lit(1), F.col(quota_col).cast("int")))
    )


def _even_quotas(df: DataFrame, target: str, sizes: dict[int, int], seed: int, salt: str) -> DataFrame:
    """(rid, target, quota): each smaller class's deficit spread evenly over its rows, the
    remainder going to rows chosen by the seed."""
    largest = max(sizes.values())
    ranked = rank_by_draw(df.select("rid", target), ["rid"], seed, salt, partition_by=[target], rank_col="_r")
    base = F.lit(0)
    extra = F.lit(0)
    for cls, n in sizes.items():
        deficit = largest - n
        if deficit <= 0 or n == 0:
            continue
        is_cls = F.col(target) == F.lit(cls)
        base = F.when(is_cls, F.lit(deficit // n)).otherwise(base)
        extra = F.when(is_cls & (F.col("_r") <= F.lit(deficit % n)), F.lit(1)).otherwise(extra)
    return ranked.withColumn("quota", base + extra).select("rid", target, "quota")


def _synthesise(real: DataFrame, quotas: DataFrame, neighbours: DataFrame, features: Sequence[str], target: str,
                seed: int, salt: str, k: int) -> DataFrame:
    """Synthetic rows between each row and a seeded choice among its neighbours (a copy when it has none)."""
    expanded = _expand(quotas)
    counts = neighbours.groupBy("qkey").agg(F.count(F.lit(1)).alias("_nn"))
    picked = expanded.join(counts, expanded["rid"] == counts["qkey"], "left").drop("qkey")
    pick = F.floor(uniform(seed, salt + "-nn", ["rid", "j"]) * F.coalesce(F.col("_nn"), F.lit(0))) + 1
    picked = picked.withColumn("_pick", F.when(F.col("_nn") > 0, pick.cast("int")))
    nb = neighbours.select(F.col("qkey").alias("rid"), F.col("nn_rank").alias("_pick"), F.col("ckey").alias("_nb"))
    picked = picked.join(nb, ["rid", "_pick"], "left")
    base = real.select("rid", *[F.col(f"`{f}`").alias(f"_x{i}") for i, f in enumerate(features)])
    other = real.select(F.col("rid").alias("_nb"), *[F.col(f"`{f}`").alias(f"_y{i}") for i, f in enumerate(features)])
    rows = picked.join(base, "rid").join(other, "_nb", "left")
    u = uniform(seed, salt + "-gap", ["rid", "j"])
    synth = rows.select(
        "rid",
        F.col("j").cast("long").alias("copy"),
        *[
            F.when(F.col("_nb").isNull(), F.col(f"_x{i}"))
            .otherwise(F.col(f"_x{i}") + u * (F.col(f"_y{i}") - F.col(f"_x{i}")))
            .alias(f)
            for i, f in enumerate(features)
        ],
        F.col(target),
        F.lit(True).alias("is_synthetic"),
    )
    return synth


def smote(df: DataFrame, features: Sequence[str], target: str, seed: int = 42, k: int = 5,
          salt: str = "smote", exact: bool = True, neighbours: DataFrame | None = None) -> DataFrame:
    """Grow each smaller class to the largest with synthetic rows on segments between a row and one
    of its ``k`` nearest same-class rows (fewer when the class is small; a copy for a one-row class).

    Input carries ``rid``; output has ``rid`` and ``copy`` (together the row's key; ``copy`` is 0 for a real row
    and counts its synthetic ones), the features, the target and ``is_synthetic``. Without ``exact`` the
    neighbours are approximate, which reads less of large tables. ``neighbours`` gives them as ``knn`` returns them."""
    real = df.select("rid", F.lit(0).cast("long").alias("copy"), *features, target, F.lit(False).alias("is_synthetic"))
    sizes = class_sizes(real, target)
    if len(sizes) < 2 or len(set(sizes.values())) == 1:
        return real
    quotas = _even_quotas(real, target, sizes, seed, salt)
    minority = real.join(quotas.filter(F.col("quota") > 0).select("rid"), "rid", "left_semi")
    small_classes = [c for c, n in sizes.items() if n < max(sizes.values())]
    pool = real.filter(F.col(target).isin(small_classes))
    if neighbours is None:
        neighbours = knn(minority, pool, features, k, group_col=target, exact=exact)
    synth = _synthesise(real, quotas, neighbours, features, target, seed, salt, k)
    return real.unionByName(synth)


def adasyn(df: DataFrame, features: Sequence[str], target: str, seed: int = 42, k: int = 5,
           salt: str = "adasyn") -> DataFrame:
    """ADASYN: G = majority - minority rows; each minority row's share of G follows the share of
    majority rows among its k nearest rows of any class (floor, remainders to the largest
    fractions, ties by row key); synthetic rows lie towards one of its k nearest minority rows."""
    real = df.select("rid", F.lit(0).cast("long").alias("copy"), *features, target, F.lit(False).alias("is_synthetic"))
    sizes = class_sizes(real, target)
    if len(sizes) < 2:
        return real
    minority_cls = min(sizes, key=lambda c: (sizes[c], c))
    majority_n = max(sizes.values())
    g = majority_n - sizes[minority_cls]
    if g <= 0:
        return real
    minority = real.filter(F.col(target) == minority_cls)
    any_nb = knn(minority, real, features, k, exclude_self=True)
    labels = real.select(F.col("rid").alias("ckey"), F.col(target).alias("_nb_cls"))
    ratio = any_nb.join(labels, "ckey").groupBy("qkey").agg(
        (F.count_if(F.col("_nb_cls") != minority_cls) / F.count(F.lit(1))).alias("d")
    )
    ratio = minority.select(F.col("rid").alias("qkey")).join(ratio, "qkey", "left").fillna(0.0, ["d"])
    total = ratio.agg(F.sum("d").alias("s")).first()["s"] or 0.0
    if total <= 0:
        return real
    exact = ratio.withColumn("_share", F.col("d") * F.lit(float(g)) / F.lit(float(total)))
    exact = exact.withColumn("_base", F.floor("_share").cast("long")).withColumn("_frac", F.col("_share") - F.col("_base"))
    leftover = int(g - exact.agg(F.sum("_base").alias("b")).first()["b"])
    # The remainder goes to the largest fractions (ties by row key), ranked without one-task windows.
    ranked = exact_rank(exact, [F.desc("_frac"), F.asc("qkey")], rank_col="_r")
    quotas = ranked.select(
        F.col("qkey").alias("rid"), F.lit(minority_cls).alias(target),
        (F.col("_base") + F.when(F.col("_r") <= leftover, 1).otherwise(0)).alias("quota"),
    )
    same = knn(minority, minority, features, k, exclude_self=True)
    synth = _synthesise(real, quotas, same, features, target, seed, salt, k)
    return real.unionByName(synth)


def edited_nearest_neighbours(df: DataFrame, features: Sequence[str], target: str, k: int = 3) -> DataFrame:
    """Drop rows whose k nearest other rows mostly carry a different label (ties by row key)."""
    df = unique_keys(df)
    nb = knn(df, df, features, k, exclude_self=True)
    labels = df.select(F.col("rid").alias("ckey"), F.col(target).alias("_nb_cls"))
    mine = df.select(F.col("rid").alias("qkey"), F.col(target).alias("_cls"))
    votes = nb.join(labels, "ckey").join(mine, "qkey").groupBy("qkey").agg(
        F.count_if(F.col("_nb_cls") != F.col("_cls")).alias("_disagree"), F.count(F.lit(1)).alias("_n")
    )
    drop = votes.filter(F.col("_disagree") * 2 > F.col("_n")).select(F.col("qkey").alias("rid"))
    return df.join(drop, "rid", "left_anti")


def tomek_links_removed(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Drop both rows of every pair of opposite-label mutual nearest neighbours."""
    df = unique_keys(df)
    nn = knn(df, df, features, 1, exclude_self=True).select("qkey", "ckey")
    labels = df.select(F.col("rid").alias("_k"), F.col(target).alias("_cls"))
    mutual = nn.alias("a").join(nn.alias("b"), (F.col("a.qkey") == F.col("b.ckey")) & (F.col("a.ckey") == F.col("b.qkey")))
    pairs = mutual.select(F.col("a.qkey").alias("x"), F.col("a.ckey").alias("y"))
    pairs = pairs.join(labels.withColumnRenamed("_k", "x").withColumnRenamed("_cls", "cx"), "x").join(
        labels.withColumnRenamed("_k", "y").withColumnRenamed("_cls", "cy"), "y"
    ).filter(F.col("cx") != F.col("cy"))
    drop = pairs.select(F.col("x").alias("rid"))
    return df.join(drop, "rid", "left_anti")


def random_oversample(df: DataFrame, target: str, seed: int = 42, salt: str = "oversample") -> DataFrame:
    """All rows once (is_synthetic false) plus, for each smaller class, copies drawn with
    replacement by the seed until it matches the largest class (is_synthetic true)."""
    sizes = class_sizes(df, target)
    real = df.withColumns({"is_synthetic": F.lit(False), "copy": F.lit(0).cast("long")})
    if not sizes:
        return real
    largest = max(sizes.values())
    ranked = rank_by_draw(real, ["rid"], seed, salt + "-order", partition_by=[target], rank_col="_r")
    spark = df.sparkSession
    copies = None
    for cls, n in sizes.items():
        deficit = largest - n
        if deficit <= 0:
            continue
        picks = spark.range(1, deficit + 1).withColumnRenamed("id", "j").withColumn("_cls", F.lit(cls))
        picks = picks.withColumn(
            "_r", (F.floor(uniform(seed, f"{salt}-{cls}", ["j"]) * F.lit(n)) + 1).cast("long")
        )
        rows = ranked.filter(F.col(target) == cls).join(picks.drop("_cls"), "_r")
        rows = rows.withColumns({"copy": F.col("j"), "is_synthetic": F.lit(True)}).drop("j")
        copies = rows if copies is None else copies.unionByName(rows)
    out = real
    if copies is not None:
        out = out.unionByName(copies.drop("_r"))
    return out


def random_undersample(df: DataFrame, target: str, seed: int = 42, salt: str = "undersample") -> DataFrame:
    """Exactly m rows of each class, m the smallest class size, chosen without replacement."""
    sizes = class_sizes(df, target)
    if not sizes:
        return df
    m = min(sizes.values())
    ranked = rank_by_draw(df, ["rid"], seed, salt, partition_by=[target], rank_col="_r")
    return ranked.filter(F.col("_r") <= m).drop("_r")
