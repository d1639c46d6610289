"""Exact global ranks without a single-partition window.

``rank_by_draw`` ranks rows in seeded random order: rows are spread over 4,096 hash buckets
(a prefix of the digest, so the buckets are themselves in draw order); bucket sizes are counted,
turned into offsets on the tiny summary, and added to a row number within each bucket.

``exact_rank`` ranks rows by any sort order: the rows are range-partitioned (Spark samples the
order key, so a hot key is split over several partitions), sorted within each partition and
checkpointed so the partition layout is fixed; per-partition counts then give each partition's
offset. Both keep every step distributed and bring only bounded summaries together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicohort.config import checkpoint_dir, default_partitions
from clinicohort.functions.random import draw
from clinicohort.functions.values import col

BUCKET_DIGITS = 3  # 16**3 = 4,096 buckets


def rank_by_draw(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    salt: str,
    partition_by: Sequence[str] = (),
    rank_col: str = "draw_rank",
) -> DataFrame:
    """Add ``rank_col``: 1..n in the seeded random order of ``keys``, restarting per ``partition_by`` group.

    ``partition_by`` must have few distinct values (a class label, a fold): the offset summary
    holds one row per (group, bucket).
    """
    parts = [col(p) for p in partition_by]
    digest = draw(seed, salt, keys)
    tagged = df.withColumn("_draw", digest).withColumn("_bucket", F.substring("_draw", 1, BUCKET_DIGITS))
    counts = tagged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # At most 4,096 rows per group: a bounded side, safe to broadcast.
    offsets = F.broadcast(offsets.select(*partition_by, "_bucket", "_offset"))
    within = Window.partitionBy(*parts, "_bucket").orderBy("_draw", *[col(k) for k in keys])
    ranked = tagged.join(offsets, [*partition_by, "_bucket"]).withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(within)).cast("long")
    )
    return ranked.drop("_draw", "_bucket", "_offset")


def exact_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or default_partitions(spark)
    laid_out = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    offsets = F.broadcast(counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    ranked = laid_out.join(offsets.select("_pid", "_offset", "_first"), "_pid").withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    )
    return ranked.drop("_pid", "_pos", "_offset", "_first")


def with_totals_before(
    df: DataFrame, order: Column, values: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<value>_before``: each value column's total over the rows that come earlier in ``order``.

    Totals restart per ``partition_by`` group. Rows of a group must differ in ``order``, as those of a table of counts do.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    groups = [col(p) for p in partition_by]
    laid_out = (
        df.repartitionByRange(default_partitions(spark), *groups, order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(*before)
    sums = laid_out.groupBy("_pid", *groups).agg(*[F.sum(v).alias(v) for v in values])
    offsets = sums.select("_pid", *groups, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy("_pid", *groups).orderBy(order).rowsBetween(*before)
    totals = {f"{v}_before": F.col(f"_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values}
    # One row per partition, and one more per group.
    joined = laid_out.join(F.broadcast(offsets), ["_pid", *partition_by])
    return joined.withColumns(totals).drop("_pid", *[f"_{v}" for v in values])


def take_by_draw(df: DataFrame, keys: Sequence[str], n: int, seed: int, salt: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen uniformly without replacement by the seed."""
    return rank_by_draw(df, keys, seed, salt, rank_col="_r").filter(F.col("_r") <= n).drop("_r")
