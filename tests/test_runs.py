"""Winner choice and leaderboard over stored retrain runs (all runs are made up)."""

import datetime as dt

from haulcast.operators.runs import model_leaderboard, pick_best
from haulcast.schema import MODEL_RUNS_SCHEMA


def _runs(spark, scores_by_run):
    rows = [(i, dt.datetime(2026, 1, 1, 10, 7, 59), None, 100, ["harvesters"], s) for i, s in scores_by_run.items()]
    return spark.createDataFrame(rows, MODEL_RUNS_SCHEMA)


def test_ties_go_to_ridge_then_forest(spark):
    runs = _runs(
        spark,
        {
            1: [("boosted", 0.5), ("forest", 0.5), ("ridge", 0.5)],
            2: [("boosted", 0.5), ("forest", 0.5)],
            3: [("boosted", 0.9), ("forest", float("nan")), ("ridge", None)],
            4: None,
            5: [("ridge", None)],
            6: [("ridge", 0.1), ("ridge", 0.7), ("forest", 0.6)],
        },
    )
    got = {r.run_id: (r.best_model, r.best_r2) for r in pick_best(runs).collect()}
    assert got == {1: ("ridge", 0.5), 2: ("forest", 0.5), 3: ("boosted", 0.9), 4: (None, None), 5: (None, None), 6: ("ridge", 0.7)}


def test_leaderboard_rows(spark):
    runs = _runs(spark, {6: [("ridge", 0.1), ("ridge", 0.7), ("forest", 0.6)], 4: None, 5: [("ridge", float("nan"))]})
    got = {(r.run_id, r.model): (r.r2, r.active, r.trained_label) for r in model_leaderboard(runs).collect()}
    assert got == {
        (6, "ridge"): (0.7, True, "2026-01-01T10:07"),
        (6, "forest"): (0.6, False, "2026-01-01T10:07"),
        (5, "ridge"): (None, False, "2026-01-01T10:07"),
    }


def test_training_time_keeps_its_clock_in_any_zone(spark):
    runs = spark.createDataFrame([(1, dt.datetime(2026, 3, 8, 2, 30, 59), None, 100, ["harvesters"], [("ridge", 0.5)])], MODEL_RUNS_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert model_leaderboard(runs).first().trained_label == "2026-03-08T02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
