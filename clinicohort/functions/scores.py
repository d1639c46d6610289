"""Modified Early Warning Score (MEWS) points over four vitals.

Bands (inclusive as written; a missing vital gives NULL points):
  systolic pressure  <71:3, 71-80:2, >80-100:1, >100-199:0, >199:2
  heart rate         <41:2, 41-50:1, >50-100:0, >100-110:1, >110-129:2, >129:3
  respiratory rate   <9:2, 9-14:0, >14-20:1, >20-29:2, >29:3
  temperature (C)    <35:2, 35-38.4:0, >38.4:2
The total skips missing parts (0 to 11); totals of 5 or more raise the alert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicohort.functions.values import col, nan_to_null

ALERT_THRESHOLD = 5


def _bands(c: str | Column, below: tuple[float, int], bands: list[tuple[float, int]], above: int) -> Column:
    """Points for ``c``: ``below = (bound, points)`` for values under bound; then each
    ``(inclusive upper bound, points)`` in order; ``above`` past the last bound."""
    v = nan_to_null(c)
    expr = F.when(v.isNull(), F.lit(None).cast("int")).when(v < below[0], F.lit(below[1]))
    for bound, points in bands:
        expr = expr.when(v <= bound, F.lit(points))
    return expr.otherwise(F.lit(above)).cast("int")


def systolic_points(c: str | Column) -> Column:
    return _bands(c, (71, 3), [(80, 2), (100, 1), (199, 0)], 2)


def heart_rate_points(c: str | Column) -> Column:
    return _bands(c, (41, 2), [(50, 1), (100, 0), (110, 1), (129, 2)], 3)


def respiration_points(c: str | Column) -> Column:
    return _bands(c, (9, 2), [(14, 0), (20, 1), (29, 2)], 3)


def temperature_points(c: str | Column) -> Column:
    return _bands(c, (35, 2), [(38.4, 0)], 2)


def total_score(*points: str | Column) -> Column:
    """Sum of the non-null parts; 0 when all are missing."""
    total = F.lit(0)
    for p in points:
        total = total + F.coalesce(col(p), F.lit(0))
    return total.cast("int")


def alert(score: str | Column, threshold: int = ALERT_THRESHOLD) -> Column:
    return col(score) >= F.lit(threshold)


def with_warning_scores(df, sbp: str, hr: str, resp: str, temp: str, keep_points: bool = True):
    """Add ``sbp_points, hr_points, resp_points, temp_points, score, alert`` to ``df``."""
    out = df.withColumns(
        {
            "sbp_points": systolic_points(sbp),
            "hr_points": heart_rate_points(hr),
            "resp_points": respiration_points(resp),
            "temp_points": temperature_points(temp),
        }
    )
    out = out.withColumn("score", total_score("sbp_points", "hr_points", "resp_points", "temp_points"))
    out = out.withColumn("alert", alert("score"))
    if not keep_points:
        out = out.drop("sbp_points", "hr_points", "resp_points", "temp_points")
    return out
