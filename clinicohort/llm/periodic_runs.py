"""Periodic runs: stretches of words that repeat with one period at least four times.

A run whose period ``q`` lies between ``size`` and ``2 * size - 1``, for a power of two ``size``, holds an aligned
block of ``size`` words that occurs again ``q`` words later. So at each such scale every second block is compared with the
window behind it, at all distances of the scale at once: the squared differences of word numbers are summed by a convolution,
computed exactly with a number-theoretic transform, and a sum of zero is an occurrence. Its distance is the seed
of a run, which is then extended word by word in both directions.

Blocks with a word that does not come again within ``2 * size - 1`` words cannot recur there and are not compared. The
texts of a batch are searched as one sequence in which unique words stand between them, so that no run crosses a border.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicohort.config import ship_package

#: A prime with 2**27 dividing PRIME - 1, so that roots of unity of every needed order exist, and a generator.
PRIME, GENERATOR = np.uint64(2013265921), 31
#: A run repeats its period at least this often, and has at least this many words.
REPEATS, LEAST_WORDS = 4, 6
#: Words searched together, and numbers transformed together; both bound the memory of a task.
SEQUENCE_WORDS, TRANSFORM_CELLS = 400_000, 1 << 21
RESULT = "runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string"


@lru_cache(maxsize=None)
def _twiddles(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    root = pow(root, -1, int(PRIME)) if inverse else root
    powers = np.ones(size // 2, np.uint64)
    filled = 1
    while filled < len(powers):
        powers[filled : 2 * filled] = powers[:filled] * np.uint64(pow(root, filled, int(PRIME))) % PRIME
        filled *= 2
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; the length is a power of two.

    Each pass halves the distance between partners and leaves its output in an order that the next one expects, so
    no reordering is needed. The inverse is not divided by the length.
    """
    count, size = rows.shape
    values, groups = rows.reshape(count, size, 1), 1
    while values.shape[1] > 1:
        half = values.shape[1] // 2
        a, b = values[:, :half], values[:, half:]
        turned = (a + (PRIME - b)) % PRIME * _twiddles(2 * half, inverse)[:half, None] % PRIME
        groups *= 2
        values = np.stack(((a + b) % PRIME, turned), axis=2).reshape(count, half, groups)
    return values.reshape(count, size)


def occurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, distance)`` wherever the block of ``size`` words at ``start`` comes again ``size`` to ``2 * size - 1`` words later.

    ``words`` must reach ``3 * size`` words beyond every start. Sums are exact modulo a prime, so a few pairs too many can appear,
    but none is missed.
    """
    places = np.arange(2 * size)
    text = words[starts[:, None] + size + places]
    block = words[starts[:, None] + places[:size]]
    flipped = np.zeros_like(text)
    flipped[:, -places[:size]] = block
    product = transform(transform(text) * transform(flipped) % PRIME, inverse=True)[:, :size]
    scale = np.uint64(pow(2 * size, -1, int(PRIME)))
    squares = np.cumsum(np.pad(text * text % PRIME, ((0, 0), (1, 0))), axis=1)
    total = squares[:, size : 2 * size] - squares[:, :size] + (block * block % PRIME).sum(axis=1)[:, None]
    row, at = np.nonzero(total % PRIME == product * scale % PRIME * np.uint64(2) % PRIME)
    return starts[row], at + size


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal those ``period`` later."""
    found, width = 0, 64
    while True:
        low = at + found if step > 0 else max(0, at - found - width + 1)
        high = min(at + found + width, len(words) - period) if step > 0 else at - found + 1
        if high <= low:
            return found
        same = (words[low:high] == words[low + period : high + period])[::step]
        if not same.all():
            return found + int(np.argmin(same))
        found, width = found + len(same), width * 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a sequence of word numbers, by start, then period."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(count, count, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    found: dict[tuple[int, int], int] = {}
    size = 1
    while REPEATS * size <= count:
        near = np.concatenate(([0], np.cumsum(again < 2 * size)))
        starts = np.arange(0, count - 2 * size + 1, 2 * size)
        starts = starts[near[starts + size] - near[starts] == size]
        if len(starts):
            # Numbers that no word has, all different, stand behind the end.
            padded = np.concatenate((words, np.arange(3 * size) + words.max() + 1)).astype(np.uint64)
            rows = max(1, TRANSFORM_CELLS // size)
            pairs = [occurrences(padded, starts[i : i + rows], size) for i in range(0, len(starts), rows)]
            done: dict[int, int] = {}
            for at, period in zip(*(np.concatenate(p).tolist() for p in zip(*pairs))):
                if at < done.get(period, 0):
                    continue
                after = _reach(words, at, period, 1)
                first = at - (_reach(words, at - 1, period, -1) if at else 0)
                done[period] = at + after
                length = at + after + period - first
                if after and length >= max(LEAST_WORDS, REPEATS * period):
                    # A multiple of the smallest period gives the same stretch again.
                    found[first, length] = min(period, found.get((first, length), period))
        size *= 2
    return sorted((first, length, period) for (first, length), period in found.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, without those that only repeat a run's first period."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [w for w, extra in zip(words, np.cumsum(edges)) if not extra]
    return b" ".join(words).decode("utf-8", "replace")


def _searched(texts: list[list[bytes]]) -> Iterator[tuple]:
    """Rows of ``RESULT`` for some texts, given as words."""
    number: dict[bytes, int] = {}
    ends = np.cumsum([len(t) + 1 for t in texts])
    numbers = np.array([i for t in texts for i in (*[number.setdefault(w, len(number)) for w in t], -1)], np.int64)
    numbers[ends - 1] = len(number) + np.arange(len(texts))
    found: list[list] = [[] for _ in texts]
    runs = find_runs(numbers)
    for text, (start, length, period) in zip(np.searchsorted(ends, [r[0] for r in runs], "right").tolist(), runs):
        found[text].append((start - int(ends[text]) + len(texts[text]) + 1, length, period))
    for words, own in zip(texts, found):
        yield [dict(zip(("start", "length", "period"), r)) for r in own], len(words), collapse(words, own)


def periodic_runs(text: Column) -> Column:
    """Struct of all ``runs`` of each text, its number of words, and the text without repetitions.

    Words are separated by ASCII spaces, tabs and line breaks. A run is a stretch with smallest period ``period`` and at least four
    times its length, and at least six words, that no neighbouring word extends; runs come by start, then
    period, with starts counted in words from 0. ``collapsed`` has the words joined by single spaces, without those that any run
    holds after its first period. Null and empty texts have no words and no runs.
    """

    @F.pandas_udf(RESULT)
    def batch(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows, group, size = [], [], 0
            for t in part:
                group.append((t or "").encode("utf-8", "replace").split())
                size += len(group[-1])
                if size >= SEQUENCE_WORDS:
                    rows += _searched(group)
                    group, size = [], 0
            rows += _searched(group) if group else []
            yield pd.DataFrame(rows, columns=["runs", "n_words", "collapsed"])

    return batch(text)


def collapse_runs(df, text: str = "text"):
    """``df`` with ``text`` replaced by its collapsed form; other columns stay."""
    ship_package(df.sparkSession)
    return df.withColumn(text, periodic_runs(F.col(f"`{text}`"))["collapsed"])
