"""Variable-order character Markov models compared by log-likelihood ratio, in DataFrame functions only.

Training counts character n-grams of labelled texts in Spark. The alphabet is fixed, so the counts that
reach the driver are bounded by its size to the power of the order plus one, whatever the input. Probabilities
of long contexts are smoothed with those of shorter ones (Witten-Bell). The model is a table of
log ratios that a column expression adds up over a text and divides by its length.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CharModel:
    """``groups[i]`` holds the characters of symbol ``i + 1``; all others, and the start, are symbol 0."""

    groups: tuple[str, ...]
    order: int = 2

    @property
    def size(self) -> int:
        return len(self.groups) + 1

    def grams(self, text: Column) -> Column:
        """Code of the n-gram that ends at each character; the first ones reach back to the start symbol."""
        symbol = {ord(c): i + 1 for i, group in enumerate(self.groups) for c in group}
        table = _array([symbol.get(c, 0) for c in range(128)], "int")
        codes = F.transform(F.split(text, ""), lambda c: F.get(table, F.least(F.ascii(c), F.lit(127))))
        grams = codes
        for _ in range(self.order):
            # One place further right, each gram meets the next character; the last has none and gives null.
            grams = F.zip_with(F.concat(F.array(F.lit(0)), grams), codes, lambda g, c: g * F.lit(self.size) + c)
        return F.when(text == "", F.expr("cast(array() as array<int>)")).otherwise(grams)

    def fit(self, samples: DataFrame, text: str, label: str) -> list[float] | None:
        """Log ratio (true over false label) of every n-gram; None unless both labels occur."""
        grams = samples.select(F.col(label).alias("label"), F.explode(self.grams(F.col(text))).alias("gram"))
        tallies: dict[bool, dict[int, int]] = {True: {}, False: {}}
        for row in grams.where("label is not null and gram is not null").groupBy("label", "gram").count().collect():
            tallies[row["label"]][row["gram"]] = row["count"]
        if not tallies[True] or not tallies[False]:
            return None
        yes, no = self._probabilities(tallies[True]), self._probabilities(tallies[False])
        return [round(log(a / b), 3) for a, b in zip(yes, no)]

    def _probabilities(self, tally: dict[int, int]) -> list[float]:
        """Probability of the last symbol of each n-gram given those before it."""
        lower = [1 / self.size] * self.size
        for order in range(self.order + 1):
            counts: dict[int, int] = defaultdict(int)
            for gram, count in tally.items():
                counts[gram % self.size ** (order + 1)] += count
            total, kinds = defaultdict(int), defaultdict(int)
            for gram, count in counts.items():
                total[gram // self.size] += count
                kinds[gram // self.size] += 1
            shorter = len(lower)
            lower = [
                (counts.get(g, 0) + (kinds[g // self.size] or 1) * lower[g % shorter]) / (total[g // self.size] + (kinds[g // self.size] or 1))
                for g in range(self.size ** (order + 1))
            ]
        return lower

    def ratio(self, text: Column, table: list[float]) -> Column:
        """Mean log ratio per character; 0 for the empty text."""
        ratios = _array(table, "double")
        total = F.aggregate(self.grams(text), F.lit(0.0), lambda s, g: s + F.coalesce(F.get(ratios, g), F.lit(0.0)))
        return F.coalesce(total / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))


def _array(values: list, kind: str) -> Column:
    """A constant array; written as text, which Spark folds into one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def threshold(scored: DataFrame, ratio: str, label: str, false_alarms: float) -> float:
    """The least ratio, at 0 or above, that at most a share ``false_alarms`` of the false-labelled samples exceed.

    Ratios are rounded up to three digits and counted, so the table that reaches the driver is bounded by
    the range of the model's log ratios.
    """
    level = F.ceil(F.greatest(F.col(ratio), F.lit(0.0)) * 1000)
    counts = scored.where(~F.col(label)).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    allowed = false_alarms * sum(r["count"] for r in counts)
    limit = counts[0]["level"] if counts else 0
    for r in counts:
        limit = r["level"]
        allowed -= r["count"]
        if allowed < 0:
            break
    return limit / 1000
