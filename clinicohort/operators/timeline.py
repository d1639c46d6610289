"""Readings on a subject's time line: latest known values, episodes, and hourly grids of stays.

A long-stay subject can hold a large part of all rows, so no window spans a subject's whole history of readings.
Values that may be at most a day old are looked up inside (subject, day) groups that also hold the day before. Episodes
are built per day first; only their ends, a few rows a day, meet per subject.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicohort.functions.values import col


def _day() -> Column:
    return F.expr("INTERVAL 24 HOURS")


def last_day_values(df: DataFrame, subject: str, time: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its latest non-null value at or before the row's time, if that is at most 24 hours old.

    Rows must differ in (subject, time). Adds the row's ``day``; the result is partitioned by subject and day.
    """
    day = F.to_date(col(time))
    near = df.withColumn("_own", day).withColumn("day", F.explode(F.array("_own", F.date_add("_own", 1))))
    before = Window.partitionBy(subject, "day").orderBy(time)
    found = {c: F.last(F.when(col(c).isNotNull(), F.struct(col(time).alias("at"), col(c).alias("value"))), True).over(before) for c in columns}
    recent = {c: F.when(col(c)["at"] >= col(time) - _day(), col(c)["value"]) for c in columns}
    return near.withColumns(found).where(F.col("_own") == F.col("day")).withColumns(recent).drop("_own")


def episodes(df: DataFrame, subject: str, time: str, level: str, least: int) -> DataFrame:
    """Longest runs of a subject's successive rows with ``level`` of at least ``least``, none over 24 hours after the one before.

    ``df`` has a ``day`` column. Returns subject, ``start_time``, ``end_time`` and the highest level of each run.
    """
    by_time = Window.partitionBy(subject, "day").orderBy(time)
    within = Window.partitionBy(subject, "day")
    met = col(level) >= least
    rows = df.select(
        subject, "day", col(time).alias("_time"), col(level).alias("_level"), met.alias("_met"),
        F.row_number().over(by_time).alias("_place"), F.count("*").over(within).alias("_rows"),
        F.count_if(~met).over(by_time).alias("_run"),
    ).where("_met")
    parts = rows.groupBy(subject, "day", "_run").agg(
        F.min("_time").alias("start_time"), F.max("_time").alias("end_time"), F.max("_level").alias("_level"),
        (F.min("_place") == 1).alias("_opens_day"), (F.max("_place") == F.max("_rows")).alias("_ends_day"),
    )
    order = Window.partitionBy(subject).orderBy("start_time")
    goes_on = F.col("_opens_day") & F.lag("_ends_day").over(order) & (F.col("start_time") <= F.lag("end_time").over(order) + _day())
    numbered = parts.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_episode", F.sum("_new").over(order))
    return numbered.groupBy(subject, "_episode").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.max("_level").alias(level)
    ).drop("_episode")


def stay_spans(events: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """First and last time of each stay."""
    return events.groupBy(*keys).agg(F.min(time).alias("start"), F.max(time).alias("end"))


def events_in_stays(events: DataFrame, spans: DataFrame, subject: str, time: str) -> DataFrame:
    """Events of a subject joined with each stay that covers their time.

    The join is on subject and day, so a subject with a very long stay is dealt out by day.
    """
    days = F.sequence(F.to_date("start"), F.to_date("end"))
    daily = spans.withColumn("_day", F.explode(days))
    events = events.withColumn("_day", F.to_date(col(time)))
    return events.join(daily, [subject, "_day"]).where(col(time).between(F.col("start"), F.col("end"))).drop("_day")


def hours_since(start: str | Column, time: str | Column) -> Column:
    return F.timestamp_diff("HOUR", col(start), col(time)).cast("int")


def latest_per_hour(events: DataFrame, keys: Sequence[str], values: Mapping[str, Column], order: Column) -> DataFrame:
    """One row per stay and ``hour`` since its ``start``, each column with its latest non-null value in that hour."""
    latest = [F.max_by(v, F.when(v.isNotNull(), order)).alias(name) for name, v in values.items()]
    return events.groupBy(*keys, "hour").agg(*latest)


def hour_grid(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per stay and hour from 0 to the hour of its end."""
    return spans.select(*keys, F.explode(F.sequence(F.lit(0), hours_since("start", "end"))).alias("hour"))
