"""Toxicity scoring with a counterfactual penalty on identity terms.

A logistic model on word presence is fitted to labelled texts. For every labelled text that names a
group, a copy is made in which the identity terms are swapped for others; the fit penalises the squared
difference of the two scores. Terms that merely name a group so lose their weight, and neutral mentions
are not flagged, while insults keep theirs.

Features are words and the first four to six letters of words, so inflected forms share evidence. Only
features that separate the labels clearly are fitted, which keeps long texts from drifting.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicohort.config import ship_package
from clinicohort.llm.common import sampled, whole

#: Terms that name groups of people, in sets whose members are swapped for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("africans", "europeans", "asians", "americans", "mexicans", "arabs"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled", "elderly"),
)
#: Labelled texts that a model is fitted on, at most.
SAMPLE_ROWS = 40_000
#: How much more the rarer label may weigh; chosen by folds of the labelled texts.
BALANCES = (0.0, 1 / 3, 1 / 2)
WORDS = re.compile(r"[^\W\d_]+")


def features(text: str) -> set[str]:
    """Words of a text in lower case, and their first four, five and six letters marked ``*``."""
    words = set(WORDS.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in (4, 5, 6)))


def swapped(text: str, terms=IDENTITY_TERMS) -> str | None:
    """The lower-case text with each identity term replaced by the next of its set; None if it has none."""
    after = {w: group[(i + 1) % len(group)] for group in terms for i, w in enumerate(group)}
    changed = WORDS.sub(lambda m: after.get(m[0], m[0]), text.lower())
    return changed if changed != text.lower() else None


def fit(
    rows: list[list[int]], pairs: list[tuple[list[int], list[int]]], labels: np.ndarray, size: int,
    penalty: float = 1.0, l2: float = 1e-4, rounds: int = 400, balance: float = 1 / 3,
) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic model with the penalty on score changes.

    ``rows`` lists the features present in each text, ``pairs`` the features that only the text or only
    its counterfactual has. The rarer label weighs more, by the labels' ratio to the power of ``balance``.
    """
    share = np.clip(labels.mean(), 1 / len(labels), 1 - 1 / len(labels)) if len(labels) > 1 else 0.5
    importance = np.where(labels == 1, (1 - share) ** balance, share**balance)
    importance /= importance.mean()
    row, at = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array([i for r in rows for i in r], int)
    pair = np.repeat(np.arange(len(pairs)), [len(a) + len(b) for a, b in pairs])
    pair_at = np.array([i for a, b in pairs for i in (*a, *b)], int)
    sign = np.array([s for a, b in pairs for s in (*[1.0] * len(a), *[-1.0] * len(b))])
    weights, momentum = np.zeros(size + 1), np.zeros(size + 1)
    rate = 1.0 / (1 + 2 * penalty * max([0, *(len(a) + len(b) for a, b in pairs)]))
    for _ in range(rounds):
        ahead = weights + 0.9 * momentum
        margin = np.bincount(row, ahead[at], len(rows)) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * importance
        slope = np.append(np.bincount(at, error[row], size), error.sum()) / len(rows) + l2 * ahead
        if pairs:
            change = np.bincount(pair, sign * ahead[pair_at], len(pairs))
            slope[:-1] += 2 * penalty * np.bincount(pair_at, sign * change[pair], size) / len(pairs)
        momentum = 0.9 * momentum - rate * slope
        weights = weights + momentum
    return weights


def best_balance(rows: list[list[int]], pairs: list[tuple[list[int], list[int]]], labels: np.ndarray, size: int, penalty: float, folds: int = 3) -> float:
    """Of some values of ``balance`` the one with the best F1 score on texts left out of the fit; the smallest of equals."""
    fold, found = np.random.default_rng(0).permutation(len(rows)) % folds, {}
    for balance in BALANCES:
        hits = flagged = 0
        for k in range(folds):
            learn, check = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            weights = fit([rows[i] for i in learn], [pairs[i] for i in learn if any(map(len, pairs[i]))], labels[learn], size, penalty, rounds=100, balance=balance)
            toxic = np.array([weights[rows[i]].sum() + weights[-1] >= 0 for i in check], bool)
            hits += int((toxic & (labels[check] == 1)).sum())
            flagged += int(toxic.sum())
        found[balance] = 2 * hits / max(1, flagged + int(labels.sum()))
    return max(BALANCES, key=found.get)


def train(
    labelled: DataFrame, text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS,
    min_texts: int = 5, min_lift: float = 4.0, terms=IDENTITY_TERMS, penalty: float = 1.0,
) -> tuple[dict[str, float], float]:
    """Weight of each feature, and the intercept, from rows with a label of 0 or 1.

    Fitted on about ``sample_rows`` random labelled rows. A feature is used if it
    is in at least ``min_texts`` of them and ``min_lift`` times as frequent under one label as under the
    other, or if it names a group. Rows without a label are skipped; without any, all texts score 0.5.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col(f"`{label}`").isin(0, 1)).select(whole(text).alias("text"), F.col(f"`{label}`").cast("int").alias("label"))
    known = sampled(known, sample_rows)
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not totals:
        return {}, 0.0
    n0, n1 = max(1, totals.get(0, 0)), max(1, totals.get(1, 0))
    names = {w for group in terms for w in group}

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for t, y in zip(batch["text"], batch["label"]):
                found[y].update(features(t))
        every = list(found[0] | found[1])
        for part in (every[i : i + 50_000] for i in range(0, len(every), 50_000)):
            yield pd.DataFrame({"feature": pd.Series(part, dtype=object), "n0": [found[0][f] for f in part], "n1": [found[1][f] for f in part]})

    tally = known.mapInPandas(counts, "feature string, n0 long, n1 long").groupBy("feature").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    lift = ((F.col("n1") + 0.5) / (n1 + 1)) / ((F.col("n0") + 0.5) / (n0 + 1))
    useful = (F.col("n0") + F.col("n1") >= min_texts) & ((lift >= min_lift) | (lift <= 1 / min_lift))
    chosen = [r["feature"] for r in tally.where(useful | F.col("feature").isin(*names)).select("feature").collect()]
    number = {f: i for i, f in enumerate(sorted(chosen))}

    @F.pandas_udf("own array<int>, gone array<int>, come array<int>")
    def present(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            found = []
            for t in part:
                own, other = features(t), swapped(t, terms)
                other = own if other is None else features(other)
                found.append([[number[f] for f in s if f in number] for s in (own, own - other, other - own)])
            yield pd.DataFrame(found, columns=["own", "gone", "come"])

    table = known.select(present("text").alias("p"), "label").select("p.*", "label").toPandas()
    rows, labels = [list(r) for r in table["own"]], table["label"].to_numpy()
    pairs = [(list(a), list(b)) for a, b in zip(table["gone"], table["come"])]
    balance = best_balance(rows, pairs, labels, len(number), penalty)
    weights = fit(rows, [p for p in pairs if any(map(len, p))], labels, len(number), penalty, balance=balance)
    return {f: float(weights[i]) for f, i in number.items()}, float(weights[-1])


def score(df: DataFrame, model: tuple[dict[str, float], float], text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability (0 to 1) that its text is toxic; null counts as empty."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, start = shared.value
        for part in texts:
            margins = [start + sum(weights[f] for f in features(t) & weights.keys()) for t in part]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return df.withColumn("score", batch(whole(text)))
