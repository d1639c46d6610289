"""Witnesses of all rows against a tree built level by level."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from clinicohort.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels of the tree over ``nodes``, lowest first."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, at):
    for level in tree[:-1]:
        first = at // 16 * 16
        yield "".join(level[first:at]), "".join(level[at + 1 : first + 16])
        at //= 16


def test_witnesses_match_a_tree_built_by_levels(spark):
    rng = random.Random(1)
    sizes = {None: 17, "": 1, "Z": 16, "a": 9000, "é": 300, "ab": 4097}
    rows = [(g, i, rng.randrange(10**9)) for g, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "site string, id long, root long").withColumn("leaf", merkle.leaf_digest(F.col("site"), F.col("id"), F.col("root")))
    found = merkle.prove(df, "site", "id").withColumn("folded", merkle.fold(F.col("leaf"), F.col("witness"))).collect()
    assert len(found) == len(rows)
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [digest("".join(map(value, r))) for r in sorted(r for r in rows if r[0] == g)] for g in groups}
    trees = {g: levels(nodes) for g, nodes in leaves.items()}
    top = levels([trees[g][-1][0] for g in groups])
    for r in found:
        g = r["site"]
        witness = [*siblings(trees[g], r["id"]), *siblings(top, groups.index(g))]
        assert [tuple(w) for w in r["witness"]] == witness
        assert (r["leaf"], r["subroot"], r["root"]) == (leaves[g][r["id"]], trees[g][-1][0], top[-1][0])
        assert r["folded"] == r["root"]


def test_repeated_null_and_missing_rows(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("a", 1), ("a", 1), ("a", None)], "site string, id long")
    df = df.withColumn("leaf", merkle.leaf_digest(F.col("site"), F.col("id")))
    found = merkle.prove(df, "site", "id").withColumn("folded", merkle.fold(F.lit("changed"), F.col("witness"))).collect()
    assert len(found) == 5 and len({r["root"] for r in found}) == 1
    assert all(r["folded"] != r["root"] for r in found)
    assert merkle.prove(df.limit(0), "site", "id").count() == 0
