"""The merged panel on made-up bedside and lab readings."""

from __future__ import annotations

import datetime as dt

from clinicohort.operators.panels import merged_panel

T1, T2, T3 = (dt.datetime(2150, 1, 1, h) for h in (1, 2, 3))
COLUMNS = "subject_id long, charttime timestamp_ntz, itemid long, value string, valueuom string"


def panel(spark):
    chart = spark.createDataFrame([
        (12, 1, T1, 220045, "81", "bpm"), (11, 1, T1, 220045, None, "/min"), (13, 1, T1, 220045, "82", None),
        (14, 1, T1, 225651, "0.3", None), (15, 2, T2, 220045, None, "bpm"), (16, 2, T3, 999, "5", None),
    ], f"row_id long, {COLUMNS}")
    labs = spark.createDataFrame([
        (1, 1, T1, 225651, "0.4", "mg/dL"), (2, 1, T1, 51222, "11", "g/dL"), (3, 3, T3, 51222, "___", None),
    ], f"labevent_id long, {COLUMNS}")
    labels = spark.createDataFrame([(1, True), (2, False)], "subject_id long, has_disease boolean")
    return merged_panel(chart, labs, labels)


def test_first_value_and_unit_of_each_item(spark):
    rows = {(r["subject_id"], r["charttime"]): r.asDict() for r in panel(spark).collect()}
    assert set(rows) == {(1, T1), (3, T3)}
    first = {k: v for k, v in rows[1, T1].items() if v is not None}
    assert first == {
        "subject_id": 1, "charttime": T1, "has_sepsis": True, "heart_rate": "81", "heart_rate_valueuom": "/min",
        "direct_bilirubin": "0.3", "direct_bilirubin_valueuom": "mg/dL", "Direct Bilirubin": "0.3",
        "Direct Bilirubin_valueuom": "mg/dL", "Hemoglobin": "11", "Hemoglobin_valueuom": "g/dL",
    }
    assert rows[3, T3]["Hemoglobin"] == "___" and rows[3, T3]["has_sepsis"] is None


def test_rows_stay_narrow_while_they_are_sorted(spark, capsys):
    panel(spark).explain()
    # One value and one unit per item and time, not a pair of text buffers for every column.
    assert 0 < capsys.readouterr().out.count("partial_min_by(") <= 4
