"""The model jobs over stored tables, with few trees to keep them quick."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulcast import jobs
from haulcast.operators.models import ModelSettings

QUICK = ModelSettings(forest_trees=3, forest_depth=3, boosted_rounds=2, boosted_depth=2)


def test_round_trip_and_single_fits(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    trip = jobs.bundle_round_trip_job(spark, folder, settings=QUICK).collect()
    assert trip and all(r.forecast_saved == r.forecast_loaded for r in trip)
    assert jobs.fit_forest_job(spark, folder, QUICK).count() == jobs.training_rows_job(spark, folder).count()


def test_week_ahead_starts_with_the_next_day_and_repeats(spark, data_dir, scratch):
    folder, root = f"{data_dir}/sf0.001", f"{scratch}/bundles"
    jobs.retrain_forecaster_job(spark, folder, corrected=True, bundle_root=root, settings=QUICK)
    week = jobs.week_ahead_plan_job(spark, folder, bundle_root=root)
    rows = {(r.site_id, r.target_day): r for r in week.collect()}
    first = jobs.haulage_plan_corrected_job(spark, folder, bundle_root=root).collect()
    assert len(rows) == 7 * len(first) and week.columns == list(first[0].asDict())
    assert all(rows[r.site_id, r.target_day] == r for r in first)
    assert rows == {(r.site_id, r.target_day): r for r in jobs.week_ahead_plan_job(spark, folder, bundle_root=root).collect()}
    assert {d for _, d in rows} == {dt.date(2027, 1, 10) + dt.timedelta(k) for k in range(7)}


def test_later_days_build_on_forecasts(spark, data_dir, scratch):
    """The second day equals a plan made a day later whose timeline records the first day's forecast."""
    folder, root = f"{data_dir}/sf0.001", f"{scratch}/bundles"
    jobs.retrain_forecaster_job(spark, folder, corrected=True, bundle_root=root, settings=QUICK)
    first, second = dt.date(2027, 1, 10), dt.date(2027, 1, 11)
    week = jobs.week_ahead_plan_job(spark, folder, days=2, bundle_root=root)
    told = week.where(F.col("target_day") == first).selectExpr("site_id", "target_day AS day", "forecast_kg AS production_kg", "expected_backlog_kg AS backlog_kg")
    past = jobs.timeline(spark, folder, corrected=True).where(F.col("day") < first).select("site_id", "day", "production_kg", "backlog_kg").union(told)
    inputs = jobs.resolved_plan(spark, folder, dt.datetime(2027, 1, 10, 12))
    rows = jobs.feat.next_day_features(inputs, past, second, corrected=True)
    want = {r.site_id: r.forecast_kg for r in jobs.fc.forecast(jobs.load_bundle(spark, root, True), rows).collect()}
    assert {r.site_id: r.forecast_kg for r in week.where(F.col("target_day") == second).collect()} == want


def test_search_scores_ridge_like_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    grid = {"ridge": [1.0, 10.0, 1000.0], "forest": [2]}
    found = {(r.model, r.value): r for r in jobs.tune_forecaster_job(spark, folder, grid, QUICK).collect()}
    table = jobs.training_rows_job(spark, folder, corrected=True).toPandas()
    x, y = table[QUICK.features].to_numpy(float), table["production_kg"].to_numpy(float)
    days, day = np.unique(table["day"].to_numpy(), return_inverse=True)
    block = len(days) // 6
    for alpha in grid["ridge"]:
        scores = []
        for fold in range(5):
            start = len(days) - (5 - fold) * block
            train, test = day < start, (day >= start) & (day < start + block)
            mean, spread = x[train].mean(0), x[train].std(0)
            spread[spread == 0] = 1
            z = (x - mean) / spread
            w = np.linalg.solve(z[train].T @ z[train] + alpha * np.eye(x.shape[1]), z[train].T @ (y[train] - y[train].mean()))
            error = y[test] - y[train].mean() - z[test] @ w
            scores.append(1 - (error**2).sum() / ((y[test] - y[test].mean()) ** 2).sum())
        assert found["ridge", alpha].mean_r2 == pytest.approx(np.mean(scores), abs=1e-6)
    best = max(found.values(), key=lambda r: r.mean_r2)
    assert [r for r in found.values() if r.best] == [best]
    assert {r.n_rows for r in found.values()} == {len(table)}


def test_search_needs_enough_rows(spark, data_dir):
    rows = jobs.training_rows_job(spark, f"{data_dir}/sf0.001", corrected=True).limit(19)
    found = jobs.ml.search_settings(rows).collect()
    assert len(found) == 7 and all(r.mean_r2 is None and not r.best and r.n_rows == 19 for r in found)


def test_backtest_inputs_ignore_what_the_day_recorded(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.feat.feature_table(jobs.timeline(spark, folder, corrected=True), corrected=True).limit(500).persist()
    day_plans, usual = jobs.hp.plans_by_day(jobs.plans(spark, folder)), jobs.hp.default_plan(jobs.clean_log(spark, folder))
    other = rows.withColumn("trips", F.col("trips") + 9).withColumn("harvesters", F.lit(None).cast("long")).withColumn("rain_mm", F.lit(77.0))
    a, b = (jobs.hp.with_planned_inputs(r, day_plans, usual) for r in (rows, other))
    assert a.columns == rows.columns and a.exceptAll(b).isEmpty() and b.where("trips is not null").count() > 400
