"""Exact duplicates found by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after deleting every ASCII space, tab and line-break character.
Only rows whose length is shared get a prefix hash, and only rows whose length and prefix are shared
have their whole content hashed.

Shared lengths and prefixes are told to all tasks as a bitmap of fixed size, so texts stay where they are read,
however many groups of copies there are. Two values can meet in one bit, which only has a few rows hashed for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicohort.llm.common import kept, numbered_columns, small, whole

SPACES = " \t\n\x0b\x0c\r"
#: Bits of the bitmap of shared values; 16 MB.
BITS = 1 << 27


def without_spaces(text: Column) -> Column:
    return F.translate(text, SPACES, "")


def _with_shared(df: DataFrame, values: list[str], flag: str) -> DataFrame:
    """``df`` with ``flag``: true for every row whose ``values`` occur in another row too, and for few others."""
    place = F.pmod(F.xxhash64(*values), F.lit(BITS))
    bucket, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    shared = df.where(F.col(values[-1]).isNotNull()).groupBy(*values).count().where("count > 1")
    bits = kept(shared.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(at).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    joined = df.withColumn("bucket", bucket).join(F.broadcast(bits), "bucket", "left")
    return joined.withColumn(flag, F.coalesce(bit & F.col(values[-1]).isNotNull(), F.lit(False))).drop("bucket", "bits")


def _refined(df: DataFrame, text: str, key: str, prefix: int) -> DataFrame:
    """``df`` with numbered columns, ``own`` (its key), ``place`` (the least of equal texts stays) and ``digest``.

    ``digest`` is null for rows that are known to be alone.
    """
    rows, name = numbered_columns(df)
    own, body = F.col(name[key]), whole(name[text])
    bare = without_spaces(body)
    place = F.struct((-F.length(body)).alias("chars"), own.isNull().alias("no_id"), own.alias("id"))
    rows = rows.withColumns({"own": own, "place": place, "size": F.length(bare)})
    rows = _with_shared(rows, ["size"], "shared")
    rows = rows.withColumn("head", F.when(F.col("shared"), F.xxhash64(F.substring(bare, 1, prefix))))
    rows = _with_shared(rows, ["size", "head"], "shared")
    return rows.withColumn("digest", F.when(F.col("shared"), F.sha2(bare, 256)))


def mark_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", prefix: int = 256) -> DataFrame:
    """``df`` with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the most code points in the original text stays, then the one with the
    smallest key (null keys last); ``keep_id`` is its key. Null counts as the empty text. Rows that repeat
    the staying row's key and text are all marked kept; ``drop_duplicates`` leaves one. Columns of ``df``
    with the three result names are replaced.
    """
    df = df.drop("keep_id", "group_size", "kept")
    rows = _refined(df, text, key, prefix)
    groups = rows.where("digest is not null").groupBy("digest").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    # Rows that are alone get keys of their own, so that they don't meet in one task.
    rows = rows.withColumn("digest", F.coalesce("digest", F.concat_ws(":", "size", F.xxhash64("own", "head"))))
    return rows.join(small(kept(groups.where("n > 1"))), "digest", "left").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(df.columns)],
        F.when(F.col("n").isNull(), F.col("own")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | F.col("place").eqNullSafe(F.col("first"))).alias("kept"),
    )


def drop_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", prefix: int = 256) -> DataFrame:
    """The rows of ``df`` that stay, one of each group of equal texts, with the columns of ``df``.

    Rows that are alone stay in the tasks that read them; of copies, each task passes on at most one of a group.
    """
    rows = _refined(df, text, key, prefix)
    row = F.struct(*[F.col(f"c{i}").alias(c) for i, c in enumerate(df.columns)]).alias("row")
    first = rows.where("digest is not null").select("digest", "place", row).groupBy("digest").agg(F.min_by("row", "place").alias("row"))
    return rows.where("digest is null").select(row).union(first.select("row")).select("row.*")
