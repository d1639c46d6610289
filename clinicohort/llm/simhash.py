"""Near-duplicate detection with SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether more than half of a text's word shingles have that
bit set in their XXH64. Texts whose fingerprints differ in at most ``max_distance`` bits are linked.

The search embeds each fingerprint as the bit counts of its 32 two-bit segments. The Manhattan
distance of two embeddings never exceeds the bit distance, so it is a safe filter. Counts are kept in
unary (00, 01, 11), which makes the Manhattan distance the bit count of an XOR. The grid cuts the
embedding into ``max_distance + 2`` groups of segments: two embeddings within the distance agree
exactly in at least two groups, hence meet in one of the cells that fix two groups. Inside a cell the
Manhattan bound is applied first and the exact bit distance second.

Cells emit a spanning forest rather than all pairs, so a large family of copies costs as many
rows as it has members. Cells above ``block`` members are cut into blocks that are compared pairwise
in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicohort.config import ship_package
from clinicohort.llm.common import kept, small, whole
from clinicohort.llm.components import connected_components

SEED = 42
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, width: int = 4) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - width + 1)
    stops = ends[min(width, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), stops.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > last).view(">i8")[0])


def fingerprints(text: Column, width: int = 4) -> Column:
    @F.pandas_udf("long")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return batch(text)


def _embedding(fp: Column) -> Column:
    """Bit counts of the two-bit segments, each in unary: 00, 01 or 11."""
    high = F.shiftrightunsigned(fp, 1)
    some = fp.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    both = fp.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(max_distance: int) -> list[int]:
    """Signed 64-bit masks, each covering two of the ``max_distance + 2`` groups of segments."""
    groups = np.array_split(np.arange(32), max_distance + 2)
    masks = [sum(3 << int(2 * s) for s in np.concatenate(pair)) for pair in combinations(groups, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _roots(cell: np.ndarray, part: np.ndarray, fp: np.ndarray, unary: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by cell: the index of each row's local representative.

    Compares every row with the one ``step`` places on, for growing steps, as long as both lie in one
    cell. ``part`` is 0 where all pairs of a cell count, else 1 or 2 for the two sides of a block pair.
    """
    root = np.arange(len(fp))
    left, step = np.arange(len(fp)), 0
    while True:
        step += 1
        left = left[left + step < len(fp)]
        left = left[cell[left] == cell[left + step]]
        if not left.size:
            return root
        right = left + step
        near = (root[left] != root[right]) & ((part[left] == 0) | (part[left] != part[right]))
        a, b = left[near], right[near]
        near = np.bitwise_count(unary[a] ^ unary[b]) <= distance
        a, b = a[near], b[near]
        near = np.bitwise_count(fp[a] ^ fp[b]) <= distance
        if not near.any():
            continue
        for i, j in zip(a[near].tolist(), b[near].tolist()):
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            root[max(i, j)] = min(i, j)
        while (root != root[root]).any():
            root = root[root]


def _links(distance: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows["cell"].to_numpy() == rows["cell"].iloc[-1] if len(rows) else np.zeros(0, bool)
            rest = rows[last]
            yield linked(rows[~last])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        fp = rows["fp"].to_numpy().view(np.uint64)
        root = _roots(rows["cell"].to_numpy(), rows["part"].to_numpy(), fp, rows["unary"].to_numpy().view(np.uint64), distance)
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": fp[moved].view(np.int64), "b": fp[root[moved]].view(np.int64)})

    return search


def near_links(prints: DataFrame, max_distance: int = 4, block: int = 16_384) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values ``fp`` within ``max_distance`` bits.

    Every pair within the distance is connected by a path of links; redundant links are left out.
    """
    ship_package(prints.sparkSession)
    unary = _embedding(F.col("fp"))
    cells = F.array(*[F.xxhash64(F.lit(i), unary.bitwiseAND(F.lit(m))) for i, m in enumerate(_cell_masks(max_distance))])
    rows = prints.select("fp", unary.alias("unary"), F.explode(cells).alias("cell"))
    large = kept(rows.groupBy("cell").count().where(F.col("count") > block))
    if large.isEmpty():
        rows = rows.withColumn("part", F.lit(0))
    else:
        rows = (
            rows.join(large, "cell", "left")
            .withColumn("blocks", F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(
                "fp",
                "unary",
                F.when(F.col("blocks") == 1, F.col("cell"))
                .otherwise(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")))
                .alias("cell"),
                F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("part"),
            )
        )
    return (
        rows.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInPandas(_links(max_distance), "a long, b long")
        .distinct()
    )


def near_duplicates(
    df: DataFrame, text: str = "text", key: str = "doc_id", width: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per row of ``df``: its key, fingerprint (signed) and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the own key included. Null and wordless
    texts have fingerprint 0 and link like others. A null key never names a component unless all keys
    in it are null. An empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    rows = kept(df.select(F.col(f"`{key}`").alias("key"), fingerprints(whole(text), width).alias("fp")))
    prints = kept(rows.groupBy("fp").agg(F.min("key").alias("first")))
    classes = kept(connected_components(near_links(prints.select("fp"), max_distance)))
    linked = classes.join(prints, classes["node"] == prints["fp"])
    smallest = kept(linked.groupBy("component").agg(F.min("first").alias("component_id")))
    members = classes.join(small(smallest), "component").select(F.col("node").alias("fp"), "component_id")
    lookup = prints.join(members, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(lookup, "fp").select(F.col("key").alias(key), "fp", "component_id")
