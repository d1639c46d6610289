"""Secret scanning: fixed patterns, and character models that tell random strings from identifiers.

The patterns find assigned values, access keys and long hexadecimal strings. Values they find, and ordinary
long words of the same texts, are the labelled samples of two Markov models; further long tokens
are reported when the random-string model fits them clearly better.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicohort.llm.char_models import CharModel, threshold
from clinicohort.llm.common import kept, whole

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds and patterns, in the order used for spans with equal starts. An assigned value needs 8 characters,
#: which is checked after matching, since a shorter one still uses up its text.
BASE = (("assign", ASSIGNMENT), ("access", "AKIA[A-Z0-9]{12,}"), ("hex", "[0-9a-f]{32,}"))
#: Tokens that the character models judge.
CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
#: Identifiers that are random by design but no secrets.
UNIQUE_ID = "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
#: Long tokens of letters alone or of digits alone: samples of ordinary identifiers.
ORDINARY = "(?<![A-Za-z0-9+/_-])(?:[A-Za-z_-]{10,}|[0-9_-]{10,})(?![A-Za-z0-9+/_-])"
MODEL = CharModel((*ascii_lowercase, *ascii_uppercase, "0123456789", "+/", "_-"), order=1)
SPAN = "array<struct<start:int,kind:int,end:int>>"
NAMES = (*(kind for kind, _ in BASE), "random")


def later(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under ``combine``; each pass reaches twice as far back, so long arrays stay cheap."""

    def step(state: Column, reach: Column) -> Column:
        rest = F.size(state) - reach
        return F.concat(F.slice(state, F.lit(1), reach), F.zip_with(F.slice(state, reach + 1, rest), F.slice(state, F.lit(1), rest), combine))

    reaches = F.array(*[F.lit(1 << i) for i in range(31)])
    # As an array of one, the values are computed once.
    return F.transform(F.array(values), lambda v: F.aggregate(F.filter(reaches, lambda r: r < F.size(v)), v, step))[0]


def _spans(text: Column, pattern: str, kind: int, accept: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost non-overlapping matches that ``accept``, in code points.

    A match starts after the text between the matches before it and those matches themselves.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text after the last match has no partner and becomes a piece that is not accepted.
    piece = lambda m, gap: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(m), F.lit(0)).alias("size"), F.coalesce(accept(m) & m.isNotNull(), F.lit(False)).alias("good"))

    def placed(pieces: Column) -> Column:
        ends = _running(F.transform(pieces, lambda p: p["gap"] + p["size"]), lambda a, b: a + b)
        span = lambda p, end: F.when(p["good"], F.struct((end - p["size"]).alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.array_compact(F.zip_with(pieces, ends, span))

    found = F.transform(F.array(F.zip_with(matches, F.split(text, pattern), piece)), placed)[0]
    return F.when(text.rlike(pattern), found).otherwise(F.expr(f"cast(array() as {SPAN})"))


def _apart(base: Column, random: Column) -> Column:
    """Base spans and those random ones that overlap none of them, by start, then kind."""
    is_base = lambda s: s["kind"] < len(BASE)

    def chosen(spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: F.when(is_base(s), s["end"]).otherwise(0)), later)
        starts = F.transform(F.reverse(spans), lambda s: F.when(is_base(s), s["start"]).otherwise(2**31 - 1))
        free = F.zip_with(ends, F.reverse(_running(starts, lambda a, b: F.least(a, b))), lambda end, start: F.struct(end.alias("after"), start.alias("before")))
        fits = lambda s, f: is_base(s) | ((f["after"] <= s["start"]) & (s["end"] <= f["before"]))
        return F.array_compact(F.zip_with(spans, free, lambda s, f: F.when(fits(s, f), s)))

    return F.when(F.size(random) == 0, base).otherwise(F.transform(F.array(F.array_sort(F.concat(base, random))), chosen)[0])


def _base_spans(text: Column) -> Column:
    long_enough = lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 8
    every = lambda m: m.isNotNull()
    found = [_spans(text, p, kind, long_enough if p == ASSIGNMENT else every) for kind, (_, p) in enumerate(BASE)]
    return F.array_sort(F.concat(*found))


def _samples(df: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """Secret parts found by the patterns (true), and ordinary identifiers (false), of all texts.

    Only the second are written to the checkpoint folder, so that no secret is left there.
    """
    texts = df.select(whole(text).alias("text"))
    values = [F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(2)), *[F.regexp_extract_all("text", F.lit(p), F.lit(0)) for _, p in BASE[1:]]]
    secret = texts.select(F.explode(F.concat(*values)).alias("value"), F.lit(True).alias("random")).where("length(value) >= 16")
    plain = texts.select(F.regexp_replace("text", "|".join(p for _, p in BASE), " ").alias("text"))
    words = plain.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("value"), F.lit(False).alias("random"))
    return secret, kept(words)


def scan_secrets(df: DataFrame, text: str = "text", false_alarms: float = 0.001) -> DataFrame:
    """``df`` with ``base_spans`` and ``spans``: arrays of (start, kind, end) sorted by start, then kind.

    ``kind`` is a position in ``NAMES``. ``spans`` adds to the base spans the random-looking tokens that do not
    overlap any of them. The models are fitted on the secrets and ordinary words of all texts,
    since secrets can be too rare for a sample. Null counts as the empty text. Without any secrets or
    ordinary words, only the base spans are found. Columns with the result names are replaced.
    """
    found = df.drop("base_spans", "spans").withColumn("base_spans", _base_spans(whole(text)))
    secret, words = _samples(df, text)
    table = MODEL.fit(secret.union(words), "value", "random")
    if table is None:
        return found.withColumn("spans", F.col("base_spans"))
    limit = threshold(words.withColumn("ratio", MODEL.ratio(F.col("value"), table)), "ratio", "random", false_alarms)
    suspect = lambda m: (MODEL.ratio(m, table) > limit) & ~m.rlike(UNIQUE_ID)
    found = found.withColumn("spans", _spans(whole(text), CANDIDATE, len(BASE), suspect))
    return found.withColumn("spans", _apart(F.col("base_spans"), F.col("spans")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(df: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``df`` with every found span of ``text`` replaced by ``mask``; texts without secrets are unchanged."""
    body = F.col(f"`{text}`")
    ends = F.concat(F.array(F.lit(0)), _running(F.transform("spans", lambda s: s["end"]), later))
    between = lambda s, end: F.when(s.isNull(), F.substring(body, end + 1, F.length(body))).when(
        s["start"] >= end, F.concat(F.substring(body, end + 1, s["start"] - end), F.lit(mask))
    )
    masked = F.array_join(F.zip_with("spans", ends, between), "")
    found = scan_secrets(df, text)
    return found.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(body)).select(*[F.col(f"`{c}`") for c in df.columns])
