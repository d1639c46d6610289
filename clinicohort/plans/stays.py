"""Jobs over the time lines of intensive-care stays: inflammatory episodes and hourly panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicohort import presets
from clinicohort.functions.values import fahrenheit_to_celsius, nan_to_null
from clinicohort.operators import timeline
from clinicohort.plans.common import run_dir, write_table
from clinicohort.plans.panels import text_labels
from clinicohort.sources.tables import Tables

STAY = ["subject_id", "stay_id"]
#: Panel column -> item, from bedside readings and from lab results. Temperature also comes in Fahrenheit.
STAY_VITALS = {"HR": 220045, "O2Sat": 229101, "Temp": 223762, "SBP": 225309, "MAP": 229104, "DBP": 229103, "Resp": 220210}
STAY_LABS = {
    "AST": 50878, "Bilirubin_total": 50885, "Creatinine": 50912, "Lactate": 50813, "Hct": 51221, "Hgb": 51222, "WBC": 51301, "Platelets": 51265,
}
#: Item -> measure and the normal range; a reading outside it counts as a sign of inflammation.
SIRS_LIMITS = {
    220045: ("heart_rate", None, 90.0), 220210: ("respiration", None, 20.0), 223762: ("temperature", 36.0, 38.0),
    223761: ("temperature", 96.8, 100.4), 51301: ("white_cells", 4.0, 12.0),
}


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_labels(spark, data_dir).select("subject_id", F.col("has_disease").alias("has_sepsis"))


def _readings(events: DataFrame, items, number: str) -> DataFrame:
    """Numeric readings of some items, with the delivery number as ``number``."""
    value = nan_to_null("valuenum")
    keep = F.col("itemid").isin(list(items)) & value.isNotNull()
    return events.where(keep).withColumns({"valuenum": value, "number": F.col(number)})


def sirs_episodes(spark: SparkSession, data_dir: str, least: int = 2) -> DataFrame:
    """Episodes in which a subject meets at least ``least`` signs of systemic inflammation at every reading time.

    Each of heart rate, respiration, temperature and white cells counts with its latest reading of the last 24 hours.
    """
    t = Tables(spark, data_dir)
    bedside, labs = (_readings(e, SIRS_LIMITS, n) for e, n in ((t.chartevents, "row_id"), (t.labevents, "labevent_id")))
    outside, value = F.lit(None).cast("boolean"), F.col("valuenum")
    for item, (_, low, high) in SIRS_LIMITS.items():
        outside = F.when(F.col("itemid") == item, (value > high) | (value < low if low is not None else F.lit(False))).otherwise(outside)
    measures = {m: [i for i, limits in SIRS_LIMITS.items() if limits[0] == m] for m in dict.fromkeys(v[0] for v in SIRS_LIMITS.values())}
    columns = ["subject_id", "charttime", "itemid", "number", outside.alias("outside")]
    readings = bedside.select(*columns).unionByName(labs.select(*columns))
    latest = [F.max_by("outside", F.when(F.col("itemid").isin(items), F.col("number"))).alias(m) for m, items in measures.items()]
    known = timeline.last_day_values(readings.groupBy("subject_id", "charttime").agg(*latest), "subject_id", "charttime", list(measures))
    signs = sum((F.coalesce(F.col(m), F.lit(False)).cast("int") for m in measures), F.lit(0))
    found = timeline.episodes(known.withColumn("max_criteria", signs), "subject_id", "charttime", "max_criteria", least)
    return found.join(_labels(spark, data_dir), "subject_id", "left").select("subject_id", "start_time", "end_time", "max_criteria", "has_sepsis")


def events_to_hourly_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vitals and labs of every intensive-care stay by hour since its first reading, empty hours included."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "events_to_hourly_panel", out_dir)
    spans = write_table(timeline.stay_spans(t.chartevents, STAY, "charttime"), f"{out}/stays")
    hour = timeline.hours_since("start", "charttime")
    order = F.struct("charttime", "number")
    number = F.when(F.col("itemid") == presets.TEMP_FAHRENHEIT_ITEM, fahrenheit_to_celsius("valuenum")).otherwise(F.col("valuenum"))
    of_item = lambda *items: F.when(F.col("itemid").isin(*items), number)
    bedside = _readings(t.chartevents, [*STAY_VITALS.values(), presets.TEMP_FAHRENHEIT_ITEM], "row_id")
    vitals = {c: of_item(i, presets.TEMP_FAHRENHEIT_ITEM) if c == "Temp" else of_item(i) for c, i in STAY_VITALS.items()}
    vitals = timeline.latest_per_hour(bedside.join(spans, STAY).withColumn("hour", hour), STAY, vitals, order)
    labs = timeline.events_in_stays(_readings(t.labevents, STAY_LABS.values(), "labevent_id"), spans, "subject_id", "charttime")
    labs = timeline.latest_per_hour(labs.withColumn("hour", hour), STAY, {c: of_item(i) for c, i in STAY_LABS.items()}, order)
    keys = [*STAY, "hour"]
    panel = timeline.hour_grid(spans, STAY).join(vitals, keys, "left").join(labs, keys, "left").join(_labels(spark, data_dir), "subject_id", "left")
    return write_table(panel.select(*keys, *STAY_VITALS, *STAY_LABS, "has_sepsis"), f"{out}/panel")
