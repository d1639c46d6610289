"""Exact and near duplicates against brute force on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

import corpus_pipeline
from clinicohort.llm import exact_dedup, simhash
from clinicohort.llm.components import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(values, distance):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_match_the_definition():
    texts = ["", None, " \t\n", "one", "Two Words", "a b c d", "a b c d e a b c d e", "É Ünï É Ünï x y", "x " * 500, "a b c"]
    for text in texts:
        assert simhash.fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_near_components_match_all_pairs(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(0, 6)):
            value ^= 1 << bit
        values.append(value)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in sorted(set(signed))], "fp long")
    expected = slow_components(values, 4)
    for block in (10_000, 7):
        classes = {r["node"]: r["component"] for r in connected_components(simhash.near_links(prints, 4, block)).collect()}
        found = [classes.get(v, v) for v in signed]
        assert len(set(found)) == len(set(expected)) == len(set(zip(found, expected)))


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long, 1), (3, long + " end", 1), (9, None, 1), (7, "", 1), (8, "something else entirely here now", 1), (5, long, 1), (None, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(df).collect()}
    assert found == {(5, 3), (3, 3), (9, 7), (7, 7), (8, 8), (None, 7)}
    assert simhash.near_duplicates(df).count() == 7
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_near_copies_with_null_or_repeated_ids(spark):
    long, other, third = (" ".join(f"{name}{i}" for i in range(3000)) for name in ("word", "other", "third"))
    rows = [(None, long), (None, long + " end"), (1, other), (2, other + " end"), (2, third), (None, third + " end"), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, df, "")
    found = [(r["doc_id"], r["text"]) for r in left.collect()]
    assert left.columns == df.columns and len(found) == 4
    assert {(1, other), (2, third), (3, None)} < set(found) and {(None, long), (None, long + " end")} & set(found)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 299: 299, 300: 299}


def test_exact_duplicates(spark):
    rows = [
        (4, "a b", "x"), (2, "ab", "x"), (3, "a\tb", "x"), (1, "abc", "x"), (6, None, "x"), (5, " \n", "x"), (8, "", "x"),
        (7, "z" * 5000 + "1", "x"), (9, "z" * 5000 + "2", "x"), (1, "abc", "x"), (None, "q", "x"), (None, "q ", "x"), (10, "a\u00a0b", "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    marked = exact_dedup.mark_duplicates(df, prefix=10)
    found = sorted(((r["doc_id"], r["text"], r["keep_id"], r["group_size"], r["kept"]) for r in marked.collect()), key=str)
    expected = [
        (4, "a b", 3, 3, False), (2, "ab", 3, 3, False), (3, "a\tb", 3, 3, True), (1, "abc", 1, 2, True), (1, "abc", 1, 2, True),
        (6, None, 5, 3, False), (5, " \n", 5, 3, True), (8, "", 5, 3, False), (7, "z" * 5000 + "1", 7, 1, True),
        (9, "z" * 5000 + "2", 9, 1, True), (None, "q", None, 2, False), (None, "q ", None, 2, True), (10, "a\u00a0b", 10, 1, True),
    ]
    assert found == sorted(expected, key=str)
    left = exact_dedup.drop_duplicates(df)
    assert left.columns == df.columns and left.count() == 7
    assert exact_dedup.mark_duplicates(df.limit(0)).count() == exact_dedup.drop_duplicates(df.limit(0)).count() == 0


def test_embedding_distance_is_a_lower_bound(spark):
    rng = np.random.default_rng(0)
    values = rng.integers(-(2**63), 2**63 - 1, 200)
    df = spark.createDataFrame([(int(v),) for v in values], "fp long")
    unary = np.array([r[0] for r in df.select(simhash._embedding(df["fp"])).collect()]).view(np.uint64)
    bits = values.view(np.uint64)
    manhattan = np.bitwise_count(unary[:, None] ^ unary[None, :])
    assert (manhattan <= np.bitwise_count(bits[:, None] ^ bits[None, :])).all()
    assert (np.bitwise_count(unary) == np.bitwise_count(bits)).all()
