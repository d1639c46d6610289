"""Feature encoding and scaling with fitted statistics.

Statistics are one aggregate pass; applying them is a projection. The fitted form of each is a
``SQLTransformer`` statement, so a fitted preparation can sit inside a persistable ``PipelineModel``
and score raw rows later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicohort.functions.values import col, nan_to_null


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def minmax_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    row = df.agg(*[F.min(nan_to_null(c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(nan_to_null(c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def minmax_expr(c: str, lo, hi):
    v = nan_to_null(c)
    if lo is None:
        return v
    span = hi - lo
    return F.lit(0.0) * v if span == 0 else (v - F.lit(lo)) / F.lit(span)


def minmax_scale(df: DataFrame, columns: Sequence[str], fitted: Mapping | None = None) -> DataFrame:
    """(x - min) / (max - min) per column, 0 for a constant column; nulls (and NaN) stay null."""
    fitted = fitted or minmax_stats(df, columns)
    return df.withColumns({c: minmax_expr(c, *fitted[c]) for c in columns})


def standard_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    row = df.agg(*[F.avg(nan_to_null(c)).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(nan_to_null(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standard_expr(c: str, mean, sd):
    v = nan_to_null(c)
    if mean is None:
        return v
    return (v - F.lit(mean)) / F.lit(sd if sd else 1.0)


def standard_scale(df: DataFrame, columns: Sequence[str], fitted: Mapping | None = None) -> DataFrame:
    """(x - mean) / population sd per column, dividing by 1 when sd is 0; nulls stay null."""
    fitted = fitted or standard_stats(df, columns)
    return df.withColumns({c: standard_expr(c, *fitted[c]) for c in columns})


def one_hot_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-null values per column, for indicator columns by name.

    Use ``one_hot_stages`` to encode many levels: it makes one sparse vector instead of a column each."""
    levels = {}
    for c in columns:
        values = df.filter(col(c).isNotNull()).select(col(c).alias("v")).distinct().orderBy("v")
        levels[c] = [r["v"] for r in values.collect()]
    return levels


def one_hot(df: DataFrame, levels: Mapping[str, Sequence], drop_source: bool = True) -> DataFrame:
    """A 0/1 column ``<column>_<value>`` per level; null gives 0 everywhere; no level dropped."""
    exprs = {}
    for c, values in levels.items():
        for v in values:
            exprs[f"{c}_{v}"] = F.coalesce((col(c) == F.lit(v)).cast("int"), F.lit(0))
    out = df.withColumns(exprs)
    return out.drop(*levels.keys()) if drop_source else out


# Fitted preparation as persistable pipeline stages.

def minmax_transformer(fitted: Mapping[str, tuple]) -> SQLTransformer:
    parts = []
    for c, (lo, hi) in fitted.items():
        if lo is None:
            parts.append(f"{_q(c)} AS {_q(c)}")
        elif hi - lo == 0:
            parts.append(f"CASE WHEN {_q(c)} IS NULL THEN NULL ELSE 0.0 END AS {_q(c)}")
        else:
            parts.append(f"({_q(c)} - {_lit(lo)}) / {_lit(hi - lo)} AS {_q(c)}")
    return _replace_columns(parts, list(fitted))


def standard_transformer(fitted: Mapping[str, tuple]) -> SQLTransformer:
    parts = []
    for c, (mean, sd) in fitted.items():
        if mean is None:
            parts.append(f"{_q(c)} AS {_q(c)}")
        else:
            parts.append(f"({_q(c)} - {_lit(mean)}) / {_lit(sd if sd else 1.0)} AS {_q(c)}")
    return _replace_columns(parts, list(fitted))


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """A stage that rescales ``columns`` to [0, 1] by their range in ``df``."""
    return minmax_transformer(minmax_stats(df, columns))


def fit_standard(df: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """A stage that centres ``columns`` and divides them by their deviation in ``df``."""
    return standard_transformer(standard_stats(df, columns))


def fill_transformer(values: Mapping[str, object], nan_as_null: bool = False) -> SQLTransformer:
    if nan_as_null:
        parts = [f"coalesce(CASE WHEN isnan({_q(c)}) THEN NULL ELSE {_q(c)} END, {_lit(v)}) AS {_q(c)}"
                 for c, v in values.items()]
    else:
        parts = [f"coalesce({_q(c)}, {_lit(v)}) AS {_q(c)}" for c, v in values.items()]
    return _replace_columns(parts, list(values))


def one_hot_stages(columns: Sequence[str]) -> tuple[list, list[str]]:
    """Stages that encode each column as a sparse 0/1 vector, and the vectors' names.

    Any number of levels is kept; null and values unseen in fitting give all zeros."""
    if not columns:
        return [], []
    index, vectors = [f"{c}_index" for c in columns], [f"{c}_levels" for c in columns]
    indexer = StringIndexer(inputCols=list(columns), outputCols=index, handleInvalid="keep", stringOrderType="alphabetAsc")
    return [indexer, OneHotEncoder(inputCols=index, outputCols=vectors, dropLast=True)], vectors


def _replace_columns(parts: list[str], names: list[str]) -> SQLTransformer:
    """A statement that replaces ``names`` with the given expressions, keeping all other columns."""
    if not parts:
        return SQLTransformer(statement="SELECT * FROM __THIS__")
    except_list = ", ".join(_q(n) for n in names)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({except_list}), {', '.join(parts)} FROM __THIS__")
