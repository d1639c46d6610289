"""Line-first cleaning: judge every line, drop the failing ones, then reject texts that lost too much."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicohort.config import ship_package
from clinicohort.llm.common import whole

#: Characters that close a sentence, a quotation or a list entry.
CLOSING = tuple(".!?:;,\"')]}»”’…。！？、：；।؟")
#: Phrases of page furniture, compared in lower case.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript|"
    r"subscribe to our|sign up for|log in|click here|licensed under|lorem ipsum"
)
#: Separators between the entries of a menu or a breadcrumb trail.
MENU = re.compile(r"\s[|»›>•·/]\s")
SYMBOLS = re.compile(r"[#*$%&|<>]")
SHOUTED = re.compile(r"[!?]{2}(?:\s|$)")


@dataclass(frozen=True)
class Rules:
    """Limits of the line rules and of the document verdict."""

    symbols_per_word: float = 0.3
    menu_entries: int = 3
    shouts_per_word: float = 0.3
    unclosed_words: int = 30
    most_lost: float = 0.5
    #: A menu with one entry per line: so many lines in a row, each of at most so many words and not closed.
    menu_lines: int = 6
    menu_words: int = 3


def line_failure(line: str, rules: Rules = Rules()) -> str | None:
    """Why a line is removed: ``navigation``, ``punctuation`` or ``boilerplate``; None for a good line."""
    words = line.count(" ") + 1
    if len(MENU.findall(line)) >= rules.menu_entries:
        return "navigation"
    if len(SYMBOLS.findall(line)) > rules.symbols_per_word * words:
        return "punctuation"
    if len(SHOUTED.findall(line)) > rules.shouts_per_word * words:
        return "punctuation"
    if words > rules.unclosed_words and not line.rstrip().endswith(CLOSING) and not any(c in line for c in ".!?。！？।؟"):
        return "punctuation"
    if len(line) < 300 and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    return None


def in_menus(lines: list[str], rules: Rules = Rules()) -> set[int]:
    """Places of the lines that belong to a menu with one entry per line; blank lines don't interrupt it."""
    found: set[int] = set()
    run: list[int] = []
    for at, line in enumerate([*lines, "."]):
        entry = line.strip()
        if not entry:
            continue
        if len(entry) <= 40 and entry.count(" ") < rules.menu_words and not entry.endswith(CLOSING):
            run.append(at)
            continue
        if len(run) >= rules.menu_lines:
            found.update(run)
        run = []
    return found


def _in_repeated_windows(words: list[bytes]) -> int:
    """Number of words that lie in a three-word window which occurs at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    size = len(number)
    if size < 2_000_000:
        windows = (ids[:-2] * size + ids[1:-1]) * size + ids[2:]
    else:
        pairs = np.unique(ids[:-2] * size + ids[1:-1], return_inverse=True)[1]
        windows = pairs * size + ids[2:]
    _, at, count = np.unique(windows, return_inverse=True, return_counts=True)
    hit = count[at] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(words) - 2 + shift] |= hit
    return int(covered.sum())


def measure(text: str, rules: Rules = Rules()) -> tuple:
    """Counts of one text, its cleaned form and the share of its characters that the line rules removed."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = text.split("\n")
    seen: set[str] = set()
    menus = in_menus(lines, rules)
    good, repeats, lost, total = [], 0, 0, 0
    for at, line in enumerate(lines):
        if line in seen:
            repeats += 1
        elif line.strip(" \t\r\x0b\x0c"):
            seen.add(line)
        else:
            continue
        total += len(line)
        if at in menus or line_failure(line, rules):
            lost += len(line)
        else:
            good.append(line)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(SYMBOLS.findall(text)),
        repeats,
        _in_repeated_windows(words),
        lost / total if total else 0.0,
        "\n".join(good),
    )


FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lost double"


def clean_lines(df: DataFrame, text: str = "text", rules: Rules = Rules(), with_text: bool = True) -> DataFrame:
    """``df`` with the counts of its texts, ``lost``, ``base_failed``, ``kept`` and, if wanted, ``clean_text``.

    ``base_failed`` marks texts under 50 words and texts with over half their words in repeated
    three-word windows. ``kept`` also asks that the line rules removed at most ``most_lost`` of the
    characters. Null counts as the empty text, which fails. Columns of ``df`` with these names are replaced.
    """
    ship_package(df.sparkSession)
    names = [f.split()[0] for f in FIELDS.split(", ")] + ["clean_text"] * with_text

    @F.pandas_udf(FIELDS + ", clean_text string" * with_text)
    def batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, rules)[: len(names)] for t in texts], columns=names)

    result = [*names, "base_failed", "kept"]
    found = df.drop(*result).withColumn("_found", batch(whole(text)))
    failed = (F.col("_found.n_words") < 50) | (100 * F.col("_found.n_repeat_words") > 50 * F.col("_found.n_words"))
    return found.select(
        *[F.col(f"`{c}`") for c in df.columns if c not in result],
        "_found.*",
        failed.alias("base_failed"),
        (~failed & (F.col("_found.lost") <= rules.most_lost)).alias("kept"),
    )
