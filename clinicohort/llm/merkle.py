"""Merkle manifest of a dataset: a digest tree over all rows, and for every row a witness that proves it.

Every row is a leaf. The leaves of a group (a source, say) stand in key order; every ``FAN`` consecutive ones are
hashed into a parent until one node is left, and the nodes of all groups, in group order, are hashed likewise into the root.

Witnesses grow with the tree. Nodes are appended in order to a ``Frontier``. An appended leaf joins an open subtree with
an empty witness; when the subtree is complete, the witness of each leaf in it gets that leaf's siblings, and the
subtree itself is appended one level up. Spark deals out the leaves in aligned blocks of ``BLOCK`` places, whose subtrees do not
depend on each other. The block roots are appended in the same way, again in blocks, until each group has one node. On the way back, the
witness of each block root completes those of the leaves below it. So no task holds more than one block, and
witnesses are neither shuffled nor stored below the block roots.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicohort.config import ship_package
from clinicohort.llm.common import kept, small
from clinicohort.operators.ranking import exact_rank

FAN, BLOCK_LEVELS = 16, 3
BLOCK = FAN**BLOCK_LEVELS
WITNESS = "array<struct<left:string,right:string>>"


class Frontier:
    """Open subtrees of a growing tree, one list of nodes per level, and the witness of every appended leaf."""

    def __init__(self, levels: int):
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        """Add a leaf; completes every subtree that it fills."""
        self.witnesses.append([])
        self._add(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        nodes = self.open[level]
        nodes.append((digest, leaves))
        if len(nodes) == FAN and level < len(self.open) - 1:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash the open nodes of a level into their parent and extend the witnesses below them by their siblings."""
        nodes, self.open[level] = self.open[level], []
        digests = "".join([d for d, _ in nodes])
        at = 0
        for digest, leaves in nodes:
            siblings = (digests[:at], digests[at + len(digest) :])
            for leaf in leaves:
                self.witnesses[leaf].append(siblings)
            at += len(digest)
        self._add(level + 1, sha256(digests.encode()).hexdigest(), range(nodes[0][1].start, nodes[-1][1].stop))

    def close(self) -> str:
        """Complete what is open, lowest level first, and return the digest of the top."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0][0]


def _grown(block: pa.Table) -> tuple[str, Frontier]:
    """Root of a block of nodes in order, and their witnesses up to it."""
    levels = BLOCK_LEVELS
    if block["total"][0].as_py() <= BLOCK:
        levels = next(n for n in range(BLOCK_LEVELS + 1) if FAN**n >= len(block))
    frontier = Frontier(levels)
    for digest in block["digest"].to_pylist():
        frontier.append(digest)
    return frontier.close(), frontier


def _root(block: pa.Table) -> pa.Table:
    block = block.sort_by("at")
    return block.slice(0, 1).select(["part", "block"]).append_column("digest", pa.array([_grown(block)[0]]))


def _proofs(names: list[str]):
    """Of a block and the row that proves its root: the nodes with whole witnesses and that row's further columns."""

    def proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        rest = [(w["left"], w["right"]) for w in above["witness"][0].as_py()]
        witnesses = [own + rest for own in _grown(block)[1].witnesses]
        sides = [pa.array([step[side] for w in witnesses for step in w], pa.string()) for side in (0, 1)]
        ends = pa.array(accumulate(map(len, witnesses), initial=0), pa.int32())
        found = {"witness": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"]))}
        for name in above.column_names:
            if name in names and name != "witness" and name not in block.column_names:
                found[name] = pa.repeat(above[name][0], len(block))
        return pa.table({n: found[n] if n in found else block[n] for n in names})

    return proofs


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Layers of placed nodes from ``nodes (part, at, digest, ...)`` up, and the top of each part as ``(part, digest)``."""
    layers = []
    while True:
        totals = nodes.groupBy("part").agg(F.count("*").alias("total"))
        layers.append(kept(nodes.join(totals, "part").withColumn("block", F.floor(F.col("at") / BLOCK))))
        roots = kept(layers[-1].groupBy("part", "block").applyInArrow(_root, "part long, block long, digest string"))
        if roots.where("block > 0").isEmpty():
            return layers, roots.select("part", "digest")
        nodes = roots.select("part", F.col("block").alias("at"), "digest")


def _descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest layer's nodes with their witnesses; ``above`` proves the top of each part: ``(part, witness, ...)``."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    further = [f for f in above.schema if f.name not in ("part", "block", "witness")]
    for layer in reversed(layers):
        own = [f for f in layer.schema if f.name not in ("total", "block")]
        schema = StructType([*own, above.schema["witness"], *further])
        pairs = layer.groupBy("part", "block").cogroup(above.groupBy("part", "block"))
        above = pairs.applyInArrow(_proofs(schema.names), schema).withColumnRenamed("at", "block")
    return above.withColumnRenamed("block", "at")


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as ``-`` if null, else as its length in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def prove(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``witness``, ``subroot`` and ``root``.

    ``leaf`` holds each row's digest. Leaves stand in the order of ``key`` (nulls first, rows with equal keys by digest) in their
    ``group``; groups stand in the order of their UTF-8 bytes, the null group first. A group with a single
    row has that leaf as its subroot, and a single group has the root as its subroot. ``witness`` lists, from leaf to root, the
    siblings to the left and right at each level. An empty table gives an empty result; columns with
    the result names are replaced.
    """
    ship_package(rows.sparkSession)
    own = [c for c in rows.columns if c not in ("witness", "subroot", "root")]
    leaves = rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    # Kept first, since sorting reads its input twice, and digests may be columns still to be computed.
    ranked = exact_rank(kept(leaves), [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")])
    # A group is told by the rank of its first row, which also puts the groups in order.
    groups = kept(ranked.groupBy("group").agg(F.min("rank").alias("part")))
    placed = ranked.join(small(groups), ranked["group"].eqNullSafe(groups["group"]))
    layers, subroots = _climb(placed.select("part", (F.col("rank") - F.col("part")).alias("at"), "digest", "row"))
    numbered = exact_rank(subroots, [F.col("part")])
    tops = numbered.select(F.lit(0).cast("long").alias("part"), (F.col("rank") - 1).alias("at"), "digest", F.col("part").alias("of"))
    group_layers, root = _climb(tops)
    proven = _descend(group_layers, root.select("part", F.expr(f"cast(array() as {WITNESS})").alias("witness"), F.col("digest").alias("root")))
    above = proven.select(F.col("of").alias("part"), "witness", F.col("digest").alias("subroot"), "root")
    return _descend(layers, above).select("row.*", "witness", "subroot", "root")


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; equal to the manifest's only if the row is unchanged."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings from leaf to root, each level from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)
