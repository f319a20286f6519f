"""Forecasts against a direct least-squares fit; the reset-risk model on held-out hearings."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from civic_metrics import jobs
from civic_metrics.plans import risk
from civic_metrics.plans.forecast import measure_forecast


def _ordinal(label: str) -> int:
    return int(label[:4]) * 4 + int(label[-1]) - 1


def test_forecast_matches_least_squares(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    table = jobs._measure_rows(spark, folder, None, None)
    history = {}
    for r in table.where("yearqtr IS NOT NULL AND value IS NOT NULL").collect():
        history.setdefault(r["index"], []).append((_ordinal(r["yearqtr"]), r["value"]))
    got = measure_forecast(table, horizon=3).collect()
    assert len(got) == 3 * len(history)
    for r in got:
        pts = history[r["index"]]
        q = np.array([p[0] for p in pts], dtype=float)
        v = np.array([p[1] for p in pts], dtype=float)
        slope, intercept = np.polyfit(q, v, 1) if len(pts) > 1 else (0.0, v[0])
        expected = intercept + slope * _ordinal(r["yearqtr"])
        assert math.isclose(r["forecast"], expected, rel_tol=1e-6, abs_tol=1e-6)
        assert _ordinal(r["yearqtr"]) > max(q)


def test_reset_risk_learns_a_planted_signal(spark):
    # Made-up initial hearings: district 'A' hearings are reset 80% of the time, others 10%.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(4000):
        district = "A" if i % 3 == 0 else "B"
        day = dt.datetime(2013, 1, 1) + dt.timedelta(days=int(i % 1000))
        reset = float(rng.random() < (0.8 if district == "A" else 0.1))
        rows.append((i, i, day, day.date(), reset, float(rng.integers(0, 200)),
                     float(rng.integers(0, 5)), district, "BLGT", "Pending", 9.0, "Delivered", 14.0, 1.0))
    schema = ("event_id BIGINT, case_id BIGINT, event_at TIMESTAMP_NTZ, hearingdate DATE, "
              "label DOUBLE, wait_days DOUBLE, prior_inspections DOUBLE, district STRING, "
              "case_type STRING, inspection_result STRING, hour DOUBLE, notice_result STRING, "
              "notice_days DOUBLE, reinspected DOUBLE")
    features = spark.createDataFrame(rows, schema)
    scored = risk.reset_risk(features, dt.date(2015, 1, 1))
    held_out = scored.collect()
    assert held_out and all(0.0 <= r["risk"] <= 1.0 for r in held_out)
    accuracy = sum((r["risk"] >= 0.5) == (r["reset"] == 1) for r in held_out) / len(held_out)
    assert accuracy > 0.8


def test_reset_risk_on_extract_is_calibrated(spark, data_dir):
    scored = jobs.hearing_reset_risk_model(spark, os.path.join(data_dir, "sf0.01"))
    stats = scored.agg(F.avg("risk").alias("mean_risk"), F.avg("reset").alias("rate"),
                       F.count(F.lit(1)).alias("n")).first()
    assert stats["n"] > 0
    # Predicted risk on held-out hearings tracks the observed reset share.
    assert abs(stats["mean_risk"] - stats["rate"]) < 0.1


def test_reset_risk_ranks_held_out_hearings(spark, data_dir):
    """A hearing that was reset has the higher risk in well over half of all pairs."""
    rows = jobs.hearing_reset_risk_model(spark, os.path.join(data_dir, "sf0.1")).select("reset", "risk").toPandas()
    reset, held = rows.risk[rows.reset == 1].to_numpy(), rows.risk[rows.reset == 0].to_numpy()
    assert len(reset) > 100 and (reset[:, None] > held).mean() > 0.65


def test_forecast_leaves_out_unfinished_quarters_and_short_series(spark):
    rows = [("a", f"{2014 + q // 4} Q{q % 4 + 1}", float(q)) for q in range(8)] + [("a", "2016 Q1", 900.0), ("a", "2016 Q2", 5.0)]
    rows += [("b", "2015 Q3", 1.0), ("b", "2015 Q4", 100.0)]
    table = spark.createDataFrame(rows, "index STRING, yearqtr STRING, value DOUBLE")
    found = {(r["index"], r["yearqtr"]): (round(r["forecast"], 6), r["points"]) for r in measure_forecast(
        table, horizon=1, as_of=dt.date(2016, 3, 30)).collect()}
    assert found == {("a", "2016 Q1"): (8.0, 8), ("b", "2016 Q1"): (50.5, 2)}
    complete = measure_forecast(table.where("index = 'a'"), horizon=1, as_of=dt.date(2016, 3, 31)).first()
    assert (complete["yearqtr"], complete["points"]) == ("2016 Q2", 9)
