"""Packing token sequences of documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on shards of pieces. A solution assigns each piece to a bin. A
crossover takes whole well-filled bins from one parent into the other, removes the pieces that
then occur twice along with their bins, and puts displaced pieces back by best fit. Each shard is
worked on by several islands that start from different orders; between epochs every island also gets
the best solution of its neighbour, and the best solution of all islands is used.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicohort.config import ship_package
from clinicohort.llm.byte_tokens import byte_tokens
from clinicohort.llm.common import kept, numbered_columns, whole

CAPACITY = 1024


def cut(ids: bytes, capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32)`` of a document's packed ids; only the first piece may be shorter."""
    total = len(ids) // 4
    first = total % capacity or min(total, capacity)
    edges = [0, *range(first, total + 1, capacity)]
    return [(n, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for n, (a, b) in enumerate(zip(edges, edges[1:]))]


def pieces(df: DataFrame, rank_file: str, end_id: int, text: str = "text", key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: its key, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and ``end_id``, so a null or empty text is one piece of one token.
    """
    ship_package(df.sparkSession)
    end = struct.pack("<I", end_id)

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("piece", "start", "length", "ids_crc32")
        for part in texts:
            tokens = byte_tokens(rank_file)
            yield pd.Series([[dict(zip(names, p)) for p in cut(tokens.ids(t) + end, capacity)] for t in part])

    return df.select(F.col(f"`{key}`"), F.explode(batch(whole(text))).alias("p")).select(F.col(f"`{key}`"), "p.*")


class Bins:
    """Free space of open bins, with best fit in constant time through a bit field of free sizes."""

    def __init__(self, capacity: int):
        self.capacity, self.count, self.open = capacity, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, number: int) -> None:
        self.by_free[free].append(number)
        self.open |= 1 << free

    def place(self, size: int) -> int:
        """The bin that ``size`` fits most tightly, or a new one."""
        fitting = self.open >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            stack = self.by_free[free]
            number = stack.pop()
            if not stack:
                self.open &= ~(1 << free)
        else:
            free, number = self.capacity, self.count
            self.count += 1
        if free > size:
            self.add(free - size, number)
        return number


def best_fit(sizes: np.ndarray, order: np.ndarray, capacity: int, bins: np.ndarray | None = None) -> np.ndarray:
    """Bin of each piece; ``bins`` holds earlier places, with -1 for pieces still to be placed."""
    state = Bins(capacity)
    bins = np.full(len(sizes), -1) if bins is None else bins.copy()
    placed = bins >= 0
    if placed.any():
        used, bins[placed] = np.unique(bins[placed], return_inverse=True)
        free = capacity - np.bincount(bins[placed], weights=sizes[placed]).astype(int)
        state.count = len(used)
        for number in np.flatnonzero(free > 0).tolist():
            state.add(int(free[number]), number)
    order = order[~placed[order]]
    bins[order] = [state.place(s) for s in sizes[order].tolist()]
    return bins


def fitness(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones (the sum of squared fills)."""
    fill = np.bincount(bins, weights=sizes) / capacity
    return -int((fill > 0).sum()), float((fill**2).sum())


def crossover(sizes: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``taker`` with about half of the well-filled bins of ``giver`` injected whole."""
    full = np.bincount(giver, weights=sizes) >= 0.998 * capacity
    chosen = (full & (rng.random(len(full)) < 0.5))[giver]
    broken = np.zeros(int(taker.max()) + 1, bool)
    broken[taker[chosen]] = True
    child = np.where(broken[taker], -1, taker)
    child[chosen] = giver[chosen] + int(taker.max()) + 1
    return best_fit(sizes, np.argsort(-sizes, kind="stable"), capacity, child)


def evolve(sizes: np.ndarray, elites: list[np.ndarray], seed: int, capacity: int, generations: int) -> np.ndarray:
    """The best solution after some generations, starting from elites or from best fit in two orders."""
    rng = np.random.default_rng(seed)
    population = list(elites)
    if len(population) < 3:
        jitter = rng.integers(0, 1 + capacity // 16, len(sizes)) if seed else 0
        population.append(best_fit(sizes, np.argsort(-(sizes + jitter), kind="stable"), capacity))
    if len(population) < 2:
        jitter = rng.integers(0, 1 + capacity // 8, len(sizes))
        population.append(best_fit(sizes, np.argsort(-(sizes + jitter), kind="stable"), capacity))
    rank = lambda s: fitness(sizes, s, capacity)
    population.sort(key=rank, reverse=True)
    least = -(-int(sizes.sum()) // capacity)
    for _ in range(generations):
        if -rank(population[0])[0] <= least:
            break
        other = population[int(rng.integers(1, len(population)))]
        population += [crossover(sizes, a, b, capacity, rng) for a, b in ((other, population[0]), (population[0], other))]
        population = sorted(population, key=rank, reverse=True)[:3]
    return population[0]


def _epoch(capacity: int, generations: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes = np.asarray(row.sizes, np.int64)
                elites = [np.asarray(e, np.int64) for e in (row.own, row.guest) if e is not None]
                bins = evolve(sizes, elites, row.island, capacity, generations)
                bins = np.unique(bins, return_inverse=True)[1]
                yield pd.DataFrame(
                    {"shard": [row.shard], "island": [row.island], "sizes": [sizes], "own": [bins], "bins": [int(bins.max()) + 1]}
                )

    return run


def pack(
    df: DataFrame,
    length: str = "length",
    capacity: int = CAPACITY,
    shard_size: int = 65_536,
    islands: int = 2,
    epochs: int = 2,
    generations: int = 20,
) -> DataFrame:
    """``df`` with the ``sequence_id`` and ``offset`` of each row; a sequence holds at most ``capacity``.

    Every row needs a ``length`` from 1 to ``capacity``; any other stops the job. Rows are dealt to shards of about ``shard_size``
    in turn, so each shard sees all lengths, ties and repeated rows included. An empty table stays empty.
    """
    ship_package(df.sparkSession)
    df = df.drop("sequence_id", "offset")
    rows, name = numbered_columns(df)
    size = F.col(name[length])
    fits = F.when(size.between(1, capacity), size.cast("int")).otherwise(F.raise_error(F.lit(f"{length} must be from 1 to {capacity}")).cast("int"))
    numbered = kept(rows.withColumns({"size": fits, "_row": F.monotonically_increasing_id()}))
    shards = max(1, -(-numbered.count() // shard_size))
    numbered = numbered.withColumn("shard", F.pmod(F.xxhash64("_row"), F.lit(shards)).cast("int"))
    numbered = kept(numbered.withColumn("at", F.row_number().over(Window.partitionBy("shard").orderBy("_row")) - 1))
    item = F.struct("at", "size")
    state = numbered.groupBy("shard").agg(F.transform(F.array_sort(F.collect_list(item)), lambda i: i["size"]).alias("sizes"))
    none = F.lit(None).cast("array<int>")
    state = state.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "sizes", none.alias("own"), none.alias("guest"))
    for epoch in range(epochs):
        if epoch:
            guests = state.select("shard", ((F.col("island") + 1) % islands).alias("island"), F.col("own").alias("guest"))
            state = state.drop("bins").join(guests, ["shard", "island"])
        spread = state.repartition(shards * islands, "shard", "island")
        state = kept(spread.mapInPandas(_epoch(capacity, generations), "shard int, island int, sizes array<int>, own array<int>, bins int"))
    best = state.groupBy("shard").agg(F.min_by(F.struct("own"), F.struct("bins", "island")).alias("best"))
    places = best.select("shard", F.posexplode("best.own").alias("at", "bin"))
    before = Window.partitionBy("shard", "bin").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.join(places, ["shard", "at"])
        .withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long"))
        .withColumn("sequence_id", F.col("shard").cast("long") * F.lit(1 << 32) + F.col("bin"))
        .select(*[F.col(new).alias(c) for c, new in name.items()], "sequence_id", "offset")
    )
