"""Long-to-wide and wide-to-long reshaping.

Pivots are written as one ``groupBy`` with a conditional aggregate per output cell, so each needs a
single shuffle (``groupBy().pivot()`` needs two) with partial aggregation before it, and the item
filter is stated explicitly so it reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicohort.functions.values import col, hour_feature_name, nan_to_null


def pivot_first(
    events: DataFrame,
    keys: Sequence[str | Column],
    items: Mapping[int, str],
    value_cols: Mapping[str, str],
    order: Column,
    item_col: str = "itemid",
    drop_empty_rows: bool = True,
    value_filter=None,
) -> DataFrame:
    """One row per key; for each item and each ``value_cols`` entry ``source -> suffix``, a column
    ``<item name><suffix>`` holding the source value of the first row (by ``order``) of that key
    and item whose source value is not null. Every item gets its columns even without readings.

    ``value_filter(column)`` optionally narrows which values count (for example NaN as missing).
    """
    item = col(item_col)
    aggs = []
    names = []
    for item_id, name in items.items():
        for source, suffix in value_cols.items():
            v = col(source)
            ok = v.isNotNull() if value_filter is None else value_filter(v)
            out = f"{name}{suffix}"
            aggs.append(F.min_by(v, F.when((item == F.lit(item_id)) & ok, order)).alias(out))
            names.append(out)
    wide = events.filter(item.isin(list(items))).groupBy(*keys).agg(*aggs)
    if drop_empty_rows and names:
        wide = wide.filter(reduce(lambda a, b: a | b, [col(n).isNotNull() for n in names]))
    return wide


def pivot_last(
    events: DataFrame,
    keys: Sequence[str | Column],
    items: Mapping[int, str],
    value_col: str,
    order: Column,
    item_col: str = "itemid",
) -> DataFrame:
    """One row per key with an item; each item column holds the value on the item's last row by
    ``order``, even when that value is null."""
    item = col(item_col)
    aggs = [F.max_by(col(value_col), F.when(item == F.lit(i), order)).alias(name) for i, name in items.items()]
    return events.filter(item.isin(list(items))).groupBy(*keys).agg(*aggs)


def last_observation(
    panel: DataFrame,
    key: str,
    order_col: str,
    columns: Sequence[str],
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: each column's non-null value at the greatest ``order_col`` where it is
    non-null (largest value on ties; NaN counts as null); ``max_columns`` take their maximum."""
    order = col(order_col)
    aggs = []
    for c in columns:
        v = nan_to_null(c)
        aggs.append(F.max_by(v, F.when(v.isNotNull(), F.struct(order, v))).alias(c))
    aggs += [F.max(col(c)).alias(c) for c in max_columns]
    return panel.groupBy(key).agg(*aggs)


def flatten_hours(
    panel: DataFrame,
    key: str,
    hour_col: str,
    variables: Sequence[str],
    hours: Sequence[int] = tuple(range(10)),
    prefix: str = "patient_h",
) -> DataFrame:
    """One row per ``key`` having a row in ``hours``; a column per (hour, variable) holding the
    smallest non-null value at that hour (NaN counts as null)."""
    hour = col(hour_col)
    aggs = []
    for h in hours:
        for v in variables:
            aggs.append(F.min(F.when(hour == F.lit(h), nan_to_null(v))).alias(hour_feature_name(h, v, prefix)))
    return panel.filter(hour.isin(list(hours))).groupBy(key).agg(*aggs)


def unpivot_panel(
    panel: DataFrame,
    ids: Sequence[str],
    variables: Sequence[str],
    variable_col: str = "variable",
    value_col: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and variable, NaN as null, null cells kept."""
    as_double = panel.select(*[col(i) for i in ids], *[nan_to_null(col(v).cast("double")).alias(v) for v in variables])
    return as_double.unpivot(list(ids), list(variables), variable_col, value_col)
