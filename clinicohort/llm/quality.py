"""Quality classification from weak labels.

Overlapping heuristic labellers vote good, bad or not at all on every text. Expectation-maximisation on
the counts of vote patterns estimates how reliable each labeller is, without any labelled data, and
gives each pattern a posterior probability. The posteriors then train a linear scorer on hashed word
shapes, which also judges texts on which all labellers are silent.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicohort.config import ship_package
from clinicohort.llm.common import sampled, whole

GOOD, SILENT, BAD = 1, 0, -1
SIZE = 1 << 12
#: Texts of each vote pattern that the scorer learns from besides the random ones.
EXAMPLES = 20
#: Letters become ``a`` or ``A``, digits ``0``, other ASCII characters stay; bytes above 127 count as letters.
SHAPES = bytes(
    ord("a") if 97 <= b <= 122 or b > 127 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b for b in range(256)
)
RUNS = re.compile(rb"(a|A|0)\1+")
#: Shapes of words in running text: a word, a capitalised word or a number, with or without punctuation.
PLAIN = re.compile(rb"[\"'(]?(?:A?a|0|a'a|a-a)[\"')]?[.,;:!?]?[\"')]?")


def _vote(value: float, good: float, bad: float) -> int:
    """BAD beyond ``bad``, GOOD beyond ``good``; the order of the two limits gives the direction."""
    sign = 1 if bad > good else -1
    return BAD if sign * value > sign * bad else GOOD if sign * value <= sign * good else SILENT


def describe(text: str) -> tuple[list[int], list[int], list[float]]:
    """Votes of the labellers, and indices and values of the hashed features of one text."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    if not n:
        return [BAD] * 7, [0], [1.0]
    shapes = Counter(RUNS.sub(rb"\1", raw.translate(SHAPES)).split())
    plain = sum(c for s, c in shapes.items() if PLAIN.fullmatch(s)) / n
    symbols = sum(raw.count(c) for c in b"#*$%&|<>") / n
    upper = sum(c for s, c in shapes.items() if s.startswith(b"A") and b"a" not in s) / n
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    top = max(Counter(words).values()) / n
    distinct = len(set(words)) / n
    echoed = 1 - len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 0.0
    votes = [
        _vote(plain, 0.9, 0.6),
        _vote(symbols, 0.02, 0.2),
        _vote(upper, 0.1, 0.4),
        _vote(repeats, 0.02, 0.15),
        _vote(top, 0.15, 0.35) if n >= 20 else SILENT,
        _vote(echoed, 0.4, 0.6) if n >= 20 else SILENT,
        _vote(distinct, 0.15, 0.04) if n >= 200 else SILENT,
    ]
    values = {zlib.crc32(s) % SIZE: 0.0 for s in shapes}
    for shape, count in shapes.items():
        values[zlib.crc32(shape) % SIZE] += count / n
    whole = ((b"plain", plain), (b"repeats", repeats), (b"echoed", echoed), (b"top", top if n >= 20 else 0.0))
    for name, value in whole:
        values[zlib.crc32(b"\0" + name) % SIZE] = values.get(zlib.crc32(b"\0" + name) % SIZE, 0.0) + value
    return votes, list(values), [v**0.5 for v in values.values()]


@dataclass(frozen=True)
class LabellerModel:
    """``share[c, labeller, vote + 1]``: how often each labeller, unless silent, gives each vote in class c (0 bad, 1 good)."""

    prior: np.ndarray
    share: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of votes."""
        at = np.arange(votes.shape[1])
        logs = np.log(self.prior) + np.stack([np.log(self.share[c][at, votes + 1]).sum(axis=1) for c in (0, 1)], axis=1)
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))


def fit_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabellerModel:
    """Expectation-maximisation from vote patterns and their counts, starting from the votes' majority."""
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        share = np.stack([[[w[votes[:, j] == v].sum() for v in (-1, 0, 1)] for j in range(votes.shape[1])] for w in weights])
        # Silence says nothing about a text: it has the same weight in both classes.
        share[:, :, 1] = 0.0
        share = (share + 0.5) / (share.sum(axis=2, keepdims=True) + 1.0)
        share[:, :, 1] = 1.0
        model = LabellerModel((weights.sum(axis=1) + 1) / (counts.sum() + 2), share)
        after = model.posterior(votes)
        if np.abs(after - good).max() < 1e-6:
            break
        good = after
    return model


def fit_scorer(index: list[np.ndarray], value: list[np.ndarray], target: np.ndarray, rounds: int = 1500, l2: float = 1e-5) -> np.ndarray:
    """Weights of a logistic scorer (the last is the intercept), by accelerated gradient steps."""
    row = np.repeat(np.arange(len(index)), [len(i) for i in index])
    at, x = np.concatenate(index), np.concatenate(value)
    weights, momentum = np.zeros(SIZE + 1), np.zeros(SIZE + 1)
    for _ in range(rounds):
        ahead = weights + 0.9 * momentum
        margin = np.bincount(row, x * ahead[at], len(index)) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        slope = np.append(np.bincount(at, x * error[row], SIZE), error.sum()) / len(index) + l2 * ahead
        momentum = 0.9 * momentum - 1.0 * slope
        weights = weights + momentum
    return weights


def score_quality(df: DataFrame, text: str = "text", sample_rows: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """``df`` with ``quality`` (0 to 1) and ``kept`` (quality at least ``threshold``), in that order last.

    The labellers are fitted on the vote patterns of all rows. The scorer is fitted on about ``sample_rows`` random
    rows and up to ``EXAMPLES`` rows of every pattern, so that it also meets rare kinds of junk; their
    votes and hashed features (not texts) go to the driver. All rows are scored. Null and wordless texts
    are rejected. An empty table stays empty. Columns of ``df`` with the two result names are replaced.
    """
    ship_package(df.sparkSession)
    df = df.drop("quality", "kept")
    texts = df.select(whole(text).alias("text"))
    fields = "votes array<tinyint>, at array<int>, value array<float>"

    @F.pandas_udf(fields)
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([describe(t) for t in part], columns=["votes", "at", "value"])

    def tally(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Vote patterns of one partition: the features of the first text of each, and how many texts have it."""
        found: dict[tuple, list] = {}
        for part in parts:
            for votes, at, value in map(describe, part["text"]):
                found.setdefault(tuple(votes), [votes, at, value, 0])[3] += 1
        yield pd.DataFrame(list(found.values()), columns=["votes", "at", "value", "n"])

    seen = texts.mapInPandas(tally, fields + ", n long").groupBy("votes", (F.spark_partition_id() % EXAMPLES).alias("slot"))
    seen = seen.agg(F.sum("n").alias("n"), F.min(F.struct("at", "value")).alias("f")).select("votes", "f.*", "n").toPandas()
    if seen.empty:
        return df.withColumns({"quality": F.lit(0.0), "kept": F.lit(False)})
    patterns, slot = np.unique(np.array([list(v) for v in seen["votes"]]), axis=0, return_inverse=True)
    labellers = fit_labellers(patterns, np.bincount(slot, seen["n"]))
    rows = pd.concat([seen, sampled(texts, sample_rows).select(features("text").alias("f")).select("f.*").toPandas()])
    target = labellers.posterior(np.array([list(v) for v in rows["votes"]]))
    weights = fit_scorer([np.asarray(a) for a in rows["at"]], [np.asarray(v) for v in rows["value"]], target)

    @F.pandas_udf("double")
    def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([judge(t) for t in part], dtype="float64")

    def judge(text: str) -> float:
        votes, at, value = describe(text)
        margin = float(weights[at] @ np.asarray(value)) + weights[-1]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30))) if text.split() else 0.0

    return df.withColumn("quality", quality(whole(text))).withColumn("kept", F.col("quality") >= threshold)
