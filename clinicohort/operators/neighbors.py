"""Exact k-nearest-neighbour search over low-dimensional numeric features, distributed.

Rows at the same position are searched once, and only the smallest keys of a position can be among the
nearest of any row, so a position that many rows share costs no more than another. Space is cut at medians
of a sample into leaves that hold similar numbers of positions. A position is first searched in
its own leaf; the k-th distance found there bounds the answer, so it is then copied to just the other leaves
within that distance. Ties are broken by the candidate key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicohort.config import checkpoint_dir, ship_package
from clinicohort.functions.values import col, nan_to_null

#: Positions sampled for the cuts, and the least number of them per leaf.
SAMPLE, PER_LEAF = 200_000, 8


class Leaves:
    """Binary cuts of space: node n leads to 2n + 1 (up to the cut) and 2n + 2; the last level are the leaves."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(2**depth - 1, int)
        self.cut = np.full(2**depth - 1, np.inf)
        self._split(points, 0)

    def _split(self, points: np.ndarray, node: int) -> None:
        if node >= len(self.axis) or len(points) < 2:
            return
        # Most of the range counts, so that single extreme readings do not decide the axis.
        low, high = np.percentile(points, [10, 90], axis=0)
        axis = int((high - low + 1e-9 * np.ptp(points, axis=0)).argmax())
        values = np.sort(points[:, axis])
        below = values[values < values[-1]]
        if not len(below):
            return
        self.axis[node], self.cut[node] = axis, min(values[(len(values) - 1) // 2], below[-1])
        left = points[:, axis] <= self.cut[node]
        self._split(points[left], 2 * node + 1)
        self._split(points[~left], 2 * node + 2)

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves for every leaf that a point's radius may reach; radius 0 gives its own leaf."""
        row, node = np.arange(len(points)), np.zeros(len(points), int)
        for _ in range(self.depth):
            place, cut = points[row, self.axis[node]], self.cut[node]
            low, high = place - radius[row] <= cut, place + radius[row] > cut
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        return row, node


#: Share of the distance to the last neighbour within which an approximate search looks into further leaves.
NEAR_SHARE = 0.5


def _nearest(places: np.ndarray, points: np.ndarray, keys: np.ndarray, wanted: int, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distances (their squares times ``scale``) and keys of the ``wanted`` points nearest to each place; ``keys`` are sorted."""
    block = max(1, 2_000_000 // max(1, len(keys)))
    for part in (places[i : i + block] for i in range(0, len(places), block)):
        dist = np.sqrt(sum((part[:, i, None] - points[None, :, i]) ** 2 for i in range(part.shape[1])) * scale)
        limit = np.partition(dist, wanted - 1, axis=1)[:, wanted - 1 : wanted] if len(keys) > wanted else np.inf
        row, at = np.nonzero(dist <= limit)
        order = np.lexsort((at, dist[row, at], row))
        row, at = row[order], at[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < wanted
        row, at = row[best], at[best]
        ends = np.searchsorted(row, np.arange(1, len(part)))
        yield from zip(np.split(dist[row, at], ends), np.split(keys[at], ends))


def _search(
    queries: DataFrame, candidates: DataFrame, features: Sequence[str], k: int, group: Column, exclude_self: bool,
    key_col: str, leaf_rows: int, exact: bool = True, scale: Callable[[int], float] = lambda grp: 1.0,
) -> DataFrame:
    """(qkey, near): each query's nearest candidates of its group, as an array of (dist, ckey).

    ``scale`` gives the factor of a group's squared distances.
    """
    spark = queries.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    names = [f"f{i}" for i in range(len(features))]
    place = ["grp", *names]
    values = [col(f).cast("double").alias(n) for f, n in zip(features, names)]
    wanted = k + int(exclude_self)

    rows = candidates.select(col(key_col).cast("long").alias("ckey"), group.cast("long").alias("grp"), *values)
    first = F.row_number().over(Window.partitionBy(*place).orderBy("ckey"))
    spots = rows.withColumn("_n", first).where(F.col("_n") <= wanted).groupBy(*place).agg(F.collect_list("ckey").alias("ckeys"))
    spots = spots.checkpoint(eager=True)
    sizes = {r["grp"]: r["count"] for r in spots.groupBy("grp").count().collect()}
    total = sum(sizes.values())
    sample = (spots.sample(SAMPLE / total, 1) if total > SAMPLE else spots).select(*place).toPandas()
    trees = {}
    for grp, size in sizes.items():
        points = sample.loc[sample["grp"] == grp, names].to_numpy(float)
        trees[grp] = Leaves(points, ceil(log2(max(1.0, min(size / leaf_rows, len(points) / PER_LEAF)))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grp, part in batch.groupby("grp"):
                if grp in trees:
                    row, leaf = trees[grp].within(part[names].to_numpy(float), part["radius"].to_numpy(float))
                    yield part.iloc[row].assign(leaf=leaf)

    def search(asked: pd.DataFrame, spots: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.empty(0, np.int64), *spots["ckeys"]])
        order = np.argsort(keys, kind="stable")
        points = np.repeat(spots[names].to_numpy(float), spots["ckeys"].map(len).to_numpy(int), axis=0)[order]
        factor = scale(int(asked["grp"].iloc[0])) if len(asked) else 1.0
        found = list(_nearest(asked[names].to_numpy(float), points, keys[order], wanted, factor))
        # A little more than the distance, so that rounding loses no tie.
        reach = [float(near[-1]) / factor**0.5 * (1 + 1e-9) if len(near) == wanted else np.inf for near, _ in found]
        out = asked[[*place, "leaf"]].assign(radius=reach)
        return out.assign(dist=pd.Series([d for d, _ in found], out.index, object), ckey=pd.Series([c for _, c in found], out.index, object))

    shape = "grp long, " + ", ".join(f"{n} double" for n in names)
    dealt = spots.withColumn("radius", F.lit(0.0)).mapInPandas(deal, f"{shape}, ckeys array<long>, radius double, leaf long").checkpoint(eager=True)

    def searched(asked: DataFrame) -> DataFrame:
        pair = asked.groupBy("grp", "leaf").cogroup(dealt.groupBy("grp", "leaf"))
        return pair.applyInPandas(search, f"{shape}, leaf long, radius double, dist array<double>, ckey array<long>")

    asking = queries.select(col(key_col).cast("long").alias("qkey"), group.cast("long").alias("grp"), *values)
    own = asking.select(*place).distinct().withColumn("radius", F.lit(0.0))
    found = searched(own.mapInPandas(deal, f"{shape}, radius double, leaf long")).checkpoint(eager=True)
    if any(t.depth for t in trees.values()):
        reach = F.col("radius") * (1.0 if exact else NEAR_SHARE)
        wider = found.select(*place, reach.alias("radius"), F.col("leaf").alias("home")).mapInPandas(deal, f"{shape}, radius double, home long, leaf long")
        found = found.unionByName(searched(wider.where("leaf <> home")))
    near = found.select(*place, F.explode(F.arrays_zip("dist", "ckey")).alias("near"))
    rank = F.row_number().over(Window.partitionBy(*place).orderBy("near"))
    best = near.withColumn("_n", rank).where(F.col("_n") <= wanted).groupBy(*place).agg(F.array_sort(F.collect_list("near")).alias("near"))
    others = F.filter("near", lambda n: n["ckey"] != F.col("qkey")) if exclude_self else F.col("near")
    return asking.join(best, place).select("qkey", F.slice(others, 1, k).alias("near"))


def knn(
    queries: DataFrame,
    candidates: DataFrame,
    features: Sequence[str],
    k: int,
    group_col: str | None = None,
    exclude_self: bool = True,
    key_col: str = "rid",
    leaf_rows: int = 2048,
    exact: bool = True,
) -> DataFrame:
    """(qkey, ckey, dist, nn_rank) for each query's ``k`` nearest candidates in the same group.

    Both inputs carry a long ``key_col`` (unique among the candidates), the ``features`` (no nulls) and
    optionally ``group_col``, which has few distinct values. With ``exclude_self`` a candidate with the query's
    key is skipped. Without ``exact`` only leaves within half of the distance to the last neighbour found are searched besides
    a query's own, which misses few neighbours and reads far fewer leaves.
    """
    group = col(group_col) if group_col else F.lit(0)
    found = _search(queries, candidates, features, k, group, exclude_self, key_col, leaf_rows, exact)
    near = found.select("qkey", F.posexplode("near").alias("pos", "n"))
    return near.select("qkey", "n.ckey", "n.dist", (F.col("pos") + 1).alias("nn_rank"))


def masked_knn(
    queries: DataFrame, candidates: DataFrame, features: Sequence[str], k: int, key_col: str = "rid", leaf_rows: int = 2048
) -> DataFrame:
    """(qkey, ckey, dist, nn_rank) with distances over jointly observed features, scaled by
    sqrt(d / used); pairs with no jointly observed feature are skipped; self is excluded.

    Rows are grouped by which features they have. For each such set among the candidates, a query is
    searched on the features it shares with that set, and the partial results are merged. The number of sets grows
    as 2^d, so ``features`` should be few.
    """
    d = len(features)
    has = sum((F.when(nan_to_null(f).isNotNull(), 1 << i).otherwise(0) for i, f in enumerate(features)), F.lit(0))
    queries, candidates = (df.withColumn("_has", has) for df in (queries, candidates))
    asked, given = (
        F.array(*[F.lit(r[0]) for r in df.select("_has").distinct().collect()]).cast("array<int>") for df in (queries, candidates)
    )

    def by_shared(df: DataFrame, sets: Column) -> DataFrame:
        """A copy of each row per set of candidates and shared features, with all other features 0."""
        shared = F.col("_set") % (1 << d)
        kept = [F.when(shared.bitwiseAND(1 << i) != 0, col(f)).otherwise(0.0).alias(f) for i, f in enumerate(features)]
        return df.withColumn("_set", F.explode(F.array_distinct(sets))).where(shared > 0).select(key_col, "_set", *kept)

    number = lambda theirs, ours: theirs * (1 << d) + theirs.bitwiseAND(ours)
    queries = by_shared(queries, F.transform(given, lambda theirs: number(theirs, F.col("_has"))))
    candidates = by_shared(candidates, F.transform(asked, lambda ours: number(F.col("_has"), ours)))
    scale = lambda number: d / (number % (1 << d)).bit_count()
    found = _search(queries, candidates, features, k, F.col("_set"), True, key_col, leaf_rows, scale=scale)
    near = found.select("qkey", F.explode("near").alias("n")).select("qkey", "n.ckey", "n.dist")
    rank = F.row_number().over(Window.partitionBy("qkey").orderBy("dist", "ckey"))
    return near.withColumn("nn_rank", rank).where(F.col("nn_rank") <= k)
