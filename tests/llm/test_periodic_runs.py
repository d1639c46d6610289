"""Runs of repeated words against a search of all periods and places."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clinicohort.llm.periodic_runs import PRIME, collapse_runs, find_runs, periodic_runs, transform


def slow_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            smaller = any(part[p:] == part[:-p] for p in range(1, q))
            if j > i and len(part) >= max(6, 4 * q) and not smaller:
                found.add((i, len(part), q))
            i = j + 1
    return sorted(found)


def mixtures(count, seed, longest=90):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < rng.randint(1, longest):
            stretch = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 9))]
            words += (stretch * rng.randint(1, 8))[: rng.randint(1, 60)]
        yield words


def test_transform_multiplies_polynomials():
    a, b = np.array([[1, 2, 3, 4, 0, 0, 0, 0]], np.uint64), np.array([[5, 6, 7, 0, 0, 0, 0, 0]], np.uint64)
    product = transform(transform(a) * transform(b) % PRIME, inverse=True) * np.uint64(pow(8, -1, int(PRIME))) % PRIME
    assert product[0].tolist() == [5, 16, 34, 52, 45, 28, 0, 0]


def test_runs_match_a_search_of_all_periods():
    for words in mixtures(600, seed=3):
        assert find_runs(np.array(words)) == slow_runs(words)


def test_texts_are_searched_apart(spark):
    rows = [" ".join(f"w{w}é" for w in words) for words in mixtures(80, seed=5, longest=40)]
    rows += [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "a b " * 9, "x y\n" * 7 + "x", " ".join(map(str, range(300))) + " 7 8 9" * 500]
    df = spark.createDataFrame([(t, 1) for t in rows + rows[-4:]], "text string, runs int").repartition(3)
    found = df.select("text", periodic_runs(F.col("text")).alias("r")).select("text", "r.*").collect()
    assert len(found) == len(rows) + 4
    for r in found:
        words = (r["text"] or "").encode().split()
        runs = slow_runs(words)
        extra = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == runs and r["n_words"] == len(words)
        assert r["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in extra).decode()
    assert {r["runs"] for r in collapse_runs(df).collect()} == {1}
    assert collapse_runs(df.limit(0)).count() == 0
