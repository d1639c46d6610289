"""Per-subject clinical panels built from delivered bedside and lab events.

* vitals panel: one row per (subject, chart time) with the first value text and unit per item;
* labelled panel: the vitals panel with units dropped, Fahrenheit folded into Celsius and the
  text-derived diagnosis label attached;
* merged panel: vitals and the lab dictionary's items from both event tables in one aggregate
  (a full outer join of per-source pivots on the same key is the pivot of their union);
* daily vitals: the first numeric reading per subject, day and vital, for warning scores;
* snapshot: one row per subject with the last reading of each chosen item.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicohort import presets
from clinicohort.functions import scores
from clinicohort.functions.values import fahrenheit_to_celsius, nan_to_null, parse_number
from clinicohort.operators.reshape import pivot_first, pivot_last

VALUE_AND_UNIT = {"value": "", "valueuom": "_valueuom"}
DAILY_VITALS = {
    presets.SYSTOLIC_ITEM: "sbp",
    presets.HEART_RATE_ITEM: "heart_rate",
    presets.RESP_RATE_ITEM: "resp_rate",
    presets.TEMP_CELSIUS_ITEM: "temperature",
}


def vitals_panel(chartevents: DataFrame, items: Mapping[int, str] = presets.VITAL_ITEMS,
                 with_units: bool = True) -> DataFrame:
    """One row per (subject_id, charttime) with a first non-null value (and unit) per item by row_id."""
    value_cols = VALUE_AND_UNIT if with_units else {"value": ""}
    return pivot_first(chartevents, ["subject_id", "charttime"], items, value_cols, F.col("row_id"))


def fold_temperature(panel: DataFrame, celsius: str = "temperature_celsius",
                     fahrenheit: str = "temperature_fahrenheit") -> DataFrame:
    """Celsius becomes (F - 32) * 5 / 9 where the Fahrenheit text parses, else its own parsed value;
    the Fahrenheit column is dropped."""
    f = parse_number(fahrenheit)
    return panel.withColumn(
        celsius, F.when(f.isNotNull(), fahrenheit_to_celsius(f)).otherwise(parse_number(celsius))
    ).drop(fahrenheit)


def labelled_panel(chartevents: DataFrame, labels: DataFrame, label_col: str = "has_sepsis") -> DataFrame:
    """Vitals panel without unit columns, temperatures in Celsius, label joined by subject."""
    panel = vitals_panel(chartevents)
    panel = panel.drop(*[c for c in panel.columns if "valueuom" in c])
    panel = fold_temperature(panel)
    lab = labels.select("subject_id", F.col("has_disease").alias(label_col))
    return panel.join(lab, "subject_id", "left")


def merged_panel(
    chartevents: DataFrame,
    labevents: DataFrame,
    labels: DataFrame,
    vital_items: Mapping[int, str] = presets.VITAL_ITEMS,
    lab_items: Mapping[int, str] = presets.LAB_ITEMS,
    label_col: str = "has_sepsis",
) -> DataFrame:
    """Vitals panel columns plus a value and unit column per lab-dictionary item (taken from both
    event tables), one row per (subject, charttime) present in either, relabelled by subject.

    The vitals panel and the lab panel are kept as separate column families (as two joined pivots
    would be), but taken from the union of the events. The bedside reading counts before the lab result, then the first
    by delivery. Each item's texts are reduced first and the wide row is put together from one map, so rows stay
    narrow until they are written."""
    cols = ["subject_id", "charttime", "itemid", "value", "valueuom"]
    chart = chartevents.select(*cols, F.lit(0).alias("_src"), F.col("row_id").alias("_seq"))
    labs = labevents.select(*cols, F.lit(1).alias("_src"), F.col("labevent_id").alias("_seq"))
    events = chart.unionByName(labs).filter(F.col("itemid").isin([*vital_items, *lab_items]))
    filled = lambda c: F.when(F.col(c).isNotNull(), F.struct("_src", "_seq"))
    # Dealt by time once; both aggregates keep that layout.
    cells = events.repartition("subject_id", "charttime").groupBy("subject_id", "charttime", "itemid").agg(
        *[F.min_by(c, filled(c)).alias(c) for c in VALUE_AND_UNIT]
    )
    rows = cells.groupBy("subject_id", "charttime").agg(
        F.map_from_entries(F.collect_list(F.struct("itemid", F.struct(*VALUE_AND_UNIT)))).alias("_cells"),
        F.bool_or(F.col("value").isNotNull()).alias("_any"),
    )
    wide = rows.filter("_any").select("subject_id", "charttime", *[
        F.col("_cells")[F.lit(item).cast("long")][source].alias(f"{name}{suffix}")
        for family in (vital_items, lab_items) for item, name in family.items() for source, suffix in VALUE_AND_UNIT.items()
    ])
    lab = labels.select("subject_id", F.col("has_disease").alias(label_col))
    return wide.join(lab, "subject_id", "left")


def results_panel(
    chartevents: DataFrame,
    labevents: DataFrame,
    labels: DataFrame,
    items: Mapping[int, str] = presets.RESULT_COLUMNS,
    vital_items: Mapping[int, str] = presets.VITAL_ITEMS,
    label_col: str = "has_sepsis",
) -> DataFrame:
    """One row per (subject_id, charttime): value and unit of each of ``items``, the labelled panel's vitals, and the label.

    The first lab result by delivery counts, else the first bedside reading; values and units are looked up separately. Rows have a
    value of an item, or a value or unit of a vital. Each item's texts are reduced first and the wide row is put together
    from one map, so its width costs no further text buffers."""
    cols = ["subject_id", "charttime", "itemid", "value", "valueuom"]
    labs = labevents.where(F.col("itemid").isin(list(items))).select(*cols, F.lit(False).alias("bedside"), F.col("labevent_id").alias("number"))
    chart = chartevents.where(F.col("itemid").isin([*items, *vital_items])).select(*cols, F.lit(True).alias("bedside"), F.col("row_id").alias("number"))
    filled = lambda c: F.when(F.col(c).isNotNull(), F.struct("bedside", "number"))
    vital = F.col("bedside") & F.col("itemid").isin(list(vital_items)) & (F.col("value").isNotNull() | F.col("valueuom").isNotNull())
    cells = labs.unionByName(chart).groupBy("subject_id", "charttime", "itemid").agg(
        F.min_by("value", filled("value")).alias("value"), F.min_by("valueuom", filled("valueuom")).alias("unit"), F.max(vital).alias("vital")
    )
    rows = cells.groupBy("subject_id", "charttime").agg(
        F.map_from_entries(F.collect_list(F.struct("itemid", F.struct("value", "unit")))).alias("cells"),
        F.max("vital").alias("vital"),
        F.max(F.col("itemid").isin(list(items)) & F.col("value").isNotNull()).alias("result"),
    ).where("vital or result")
    cell = lambda item, part: F.col("cells")[F.lit(item).cast("long")][part]
    results = []
    for item, name in items.items():
        results += [cell(item, "value").alias(name), F.when(F.col("result"), cell(item, "unit")).alias(f"{name}_valueuom")]
    vitals = {name: cell(item, "value") for item, name in vital_items.items() if item not in items}
    wide = fold_temperature(rows.select("subject_id", "charttime", *results, *[v.alias(name) for name, v in vitals.items()]))
    return wide.join(labels.select("subject_id", F.col("has_disease").alias(label_col)), "subject_id", "left")


def translate_columns(df: DataFrame, targets: Mapping[str, str], conversions: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Fold duplicate columns together: each source of ``targets``, in order, replaces its target where it is not null.

    The source is converted first and then dropped. Sources without a conversion stay as they are; a missing target is created."""
    for source, target in targets.items():
        if source in conversions:
            old = F.col(f"`{target}`") if target in df.columns else F.lit(None)
            new = F.when(F.col(f"`{source}`").isNotNull(), conversions[source](F.col(f"`{source}`"))).otherwise(old)
            df = df.withColumn(target, new)
            df = df.drop(source) if source != target else df
    return df


def daily_vitals(chartevents: DataFrame, items: Mapping[int, str] = DAILY_VITALS) -> DataFrame:
    """(subject_id, chart_date) rows with the first numeric reading per vital by (charttime, row_id);
    NaN is missing; days without any vital drop out."""
    events = chartevents.withColumn("chart_date", F.to_date("charttime")).withColumn(
        "valuenum", nan_to_null("valuenum")
    )
    return pivot_first(
        events, ["subject_id", "chart_date"], items, {"valuenum": ""}, F.struct("charttime", "row_id")
    )


def fill_within_bounded_groups(df: DataFrame, columns, partition_by, order_by) -> DataFrame:
    """Forward then backward fill with windows, for groups whose size is bounded (such as a
    subject's days over a fixed time span). Unbounded groups use ``fill.fill_forward_backward``."""
    ordered = Window.partitionBy(*partition_by).orderBy(*order_by)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {c: F.coalesce(F.last(c, True).over(upto), F.first(c, True).over(whole)) for c in columns}
    )


def daily_warning_scores(chartevents: DataFrame) -> DataFrame:
    """One early-warning score per subject and chart day, vitals filled within subject over days."""
    daily = daily_vitals(chartevents)
    filled = fill_within_bounded_groups(daily, list(DAILY_VITALS.values()), ["subject_id"], ["chart_date"])
    scored = scores.with_warning_scores(filled, "sbp", "heart_rate", "resp_rate", "temperature", keep_points=False)
    return scored.select("subject_id", "chart_date", "sbp", "heart_rate", "resp_rate", "temperature", "score", "alert")


def latest_snapshot(chartevents: DataFrame, items: Mapping[int, str] | None = None,
                    names: Mapping[int, str] | None = None) -> DataFrame:
    """One row per subject with a row of a chosen item: each item's valuenum on its last row by
    row_id, even when null (NaN counts as null). Columns are named by item id unless ``names``."""
    items = items or presets.SNAPSHOT_ITEMS
    labels = {i: (names or {}).get(i, str(i)) for i in items}
    events = chartevents.withColumn("valuenum", nan_to_null("valuenum"))
    return pivot_last(events, ["subject_id"], labels, "valuenum", F.col("row_id"))


def temperature_celsius(chartevents: DataFrame) -> DataFrame:
    """One Celsius temperature per (subject, charttime) having a Celsius or Fahrenheit row."""
    items = {presets.TEMP_CELSIUS_ITEM: "_c", presets.TEMP_FAHRENHEIT_ITEM: "_f"}
    events = chartevents.withColumn("valuenum", nan_to_null("valuenum"))
    wide = pivot_first(events, ["subject_id", "charttime"], items, {"valuenum": ""}, F.col("row_id"),
                       drop_empty_rows=False)
    return wide.select(
        "subject_id", "charttime",
        F.when(F.col("_f").isNotNull(), fahrenheit_to_celsius("_f")).otherwise(F.col("_c")).alias("temperature_c"),
    )


def named_readings(chartevents: DataFrame, labevents: DataFrame, d_items: DataFrame) -> DataFrame:
    """Bedside and lab readings with the item dictionary's label; unknown items drop out."""
    chart = chartevents.select(
        F.lit("chartevents").alias("source"), F.col("row_id").alias("reading_id"), "subject_id", "itemid",
        "charttime", "valuenum",
    )
    labs = labevents.select(
        F.lit("labevents").alias("source"), F.col("labevent_id").alias("reading_id"), "subject_id", "itemid",
        "charttime", "valuenum",
    )
    # The item dictionary is a fixed lookup table; Spark broadcasts it when its size allows.
    names = d_items.select("itemid", "label")
    return chart.unionByName(labs).join(names, "itemid").select(
        "source", "reading_id", "subject_id", "itemid", "label", "charttime", "valuenum"
    )
