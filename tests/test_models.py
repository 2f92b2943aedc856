"""Model fitting, scoring and selection on small made-up training sets."""

import datetime as dt
import math
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

import haulcast
from haulcast.operators import models as ml
from haulcast.schema import FEATURES
from haulcast.session import ship_package


def _rows(spark, n=60, seed=7, sites=2):
    """Synthetic training rows: production depends linearly on a few features plus noise."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        x = {c: float(rng.normal(10, 3)) for c in FEATURES}
        x["rain_flag"] = 1.0
        x["month"] = float(1 + i % 12)
        y = 5000 + 300 * x["harvesters"] - 200 * x["rain_mm"] + 50 * x["production_lag1"] + float(rng.normal(0, 100))
        day = dt.date(2026, 1, 1) + dt.timedelta(days=i // sites)
        out.append((1 + i % sites, day, *[x[c] for c in FEATURES], y))
    schema = "site_id long, day date, " + ", ".join(f"{c} double" for c in FEATURES) + ", production_kg double"
    df = spark.createDataFrame(out, schema)
    return df.withColumns({c: F.col(c).cast("long") for c in ("harvesters", "trips")}).withColumns(
        {c: F.col(c).cast("int") for c in ("rain_flag", "month", "iso_week", "weekday")}
    )


def test_ridge_matches_closed_form_with_constant_feature(spark):
    rows = _rows(spark)
    pdf = rows.toPandas()
    model = ml.fit("ridge", rows)
    got = dict(ml.ridge_terms(model, rows))
    X = pdf[FEATURES].to_numpy(float)
    y = pdf["production_kg"].to_numpy(float)
    mean, std = X.mean(0), X.std(0)
    Z = np.where(std > 0, (X - mean) / np.where(std > 0, std, 1), 0.0)
    beta = np.linalg.solve(Z.T @ Z + 10 * np.eye(len(FEATURES)), Z.T @ (y - y.mean()))
    for i, c in enumerate(FEATURES):
        assert math.isclose(got[c], beta[i], rel_tol=1e-7, abs_tol=1e-6), c
    assert got["rain_flag"] == pytest.approx(0.0, abs=1e-9)
    assert got["intercept"] == pytest.approx(y.mean(), rel=1e-9)


def test_standardize_laws(spark):
    z = ml.standardize(_rows(spark))
    stats = {r.feature: r for r in z.groupBy("feature").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).collect()}
    for c in FEATURES:
        assert abs(stats[c].m) < 1e-9
        assert stats[c].s == pytest.approx(0.0 if c == "rain_flag" else 1.0, abs=1e-9)


def test_folds_on_twenty_days(spark):
    days = spark.createDataFrame([(1, dt.date(2026, 1, 1) + dt.timedelta(days=i)) for i in range(20)], "site_id long, day date")
    folds = ml.time_folds(days)
    counts = {(r.fold, r.role): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    assert [counts[(i, "train")] for i in range(5)] == [5, 8, 11, 14, 17]
    assert all(counts[(i, "test")] == 3 for i in range(5))


def test_r2_for_constant_label(spark):
    df = spark.createDataFrame([(1, 5.0, 5.0), (1, 5.0, 5.0), (2, 5.0, 5.0), (2, 5.0, 4.0), (3, 1.0, 2.0), (3, 3.0, 2.0)], "g long, y double, p double")
    got = {r.g: r.r2 for r in ml.r2_by_group(df, ["g"], label="y", prediction="p").collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 0.0}


def test_pick_order():
    assert ml.best_model({"ridge": 0.5, "forest": 0.5, "boosted": 0.5}) == "ridge"
    assert ml.best_model({"ridge": float("nan"), "forest": 0.1, "boosted": 0.2}) == "boosted"
    assert ml.best_model({"ridge": float("nan")}) is None


def test_forest_laws(spark):
    rows = _rows(spark)
    a = ml.predict(ml.fit("forest", rows), rows)
    b = ml.predict(ml.fit("forest", rows), rows)
    lo, hi = rows.agg(F.min("production_kg"), F.max("production_kg")).first()
    assert a.filter((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    assert ml.r2_by_group(a, []).first().r2 > 0
    assert sorted(r.prediction for r in a.collect()) == sorted(r.prediction for r in b.collect())


def test_boosted_laws(spark):
    rows = _rows(spark)
    pred = ml.predict(ml.fit("boosted", rows), rows)
    assert ml.r2_by_group(pred, []).first().r2 > 0.5


def test_tree_models_do_not_depend_on_how_rows_arrive(spark):
    settings = ml.ModelSettings(forest_trees=3, forest_depth=4, boosted_rounds=2, boosted_depth=3)
    rows = _rows(spark, n=10_500, sites=30).persist()
    for name in ("forest", "boosted"):
        sums = set()
        for arrived in (rows.coalesce(1), rows.repartition(7).orderBy(F.rand(3))):
            model = ml.fit(name, ml.prepared(arrived, settings).checkpoint(), settings)
            sums.add(tuple(r.prediction for r in ml.predict(model, rows.orderBy("site_id", "day")).collect()))
        assert len(sums) == 1, name


def test_models_trained_together_equal_those_trained_alone_and_share_jobs(spark):
    settings = ml.ModelSettings(forest_trees=3, forest_depth=3, boosted_rounds=3, boosted_depth=3)
    rows = ml.with_day_index(_rows(spark, n=120))[0].checkpoint()
    context = spark.sparkContext

    def jobs_of(name, table, limits):
        group = f"{name}-{limits}"
        context.setJobGroup(group, group)
        models = ml.fit_until(name, table, limits, settings)
        return models, len(context.statusTracker().getJobIdsForGroup(group))

    for name in ("forest", "boosted"):
        together, shared = jobs_of(name, rows, [20, 40, None])
        early, alone = jobs_of(name, rows.filter("day_index < 20"), [None])
        assert shared == alone
        a, b = ([r.prediction for r in ml.predict(m[0], rows).orderBy("site_id", "day").collect()] for m in (together, early))
        assert a == b and len(set(a)) > 1


def test_ridge_cross_validation_matches_numpy(spark):
    rows = _rows(spark, n=84, sites=3)
    got = {(m, i): r for m, i, r in ml.cross_validate(rows, models=["ridge"])}
    pdf = rows.toPandas().sort_values(["day", "site_id"])
    days = sorted(pdf["day"].unique())
    index = {d: i for i, d in enumerate(days)}
    idx = pdf["day"].map(index).to_numpy()
    X, y = pdf[FEATURES].to_numpy(float), pdf["production_kg"].to_numpy(float)
    for i, (start, end) in enumerate(ml.fold_bounds(len(days))):
        tr, te = idx < start, (idx >= start) & (idx < end)
        mean, std = X[tr].mean(0), X[tr].std(0)
        safe = np.where(std > 0, std, 1)
        Z = np.where(std > 0, (X[tr] - mean) / safe, 0.0)
        beta = np.linalg.solve(Z.T @ Z + 10 * np.eye(len(FEATURES)), Z.T @ (y[tr] - y[tr].mean()))
        pred = y[tr].mean() + np.where(std > 0, (X[te] - mean) / safe, 0.0) @ beta
        r2 = 1 - ((y[te] - pred) ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum()
        assert got[("ridge", i)] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_training_partitions_follow_the_rows(spark):
    rows = spark.range(100).selectExpr(*(f"id AS {k}" for k in ml.KEYS), "id AS day", "id AS x")
    counts = [ml.prepared(rows.limit(n), ml.ModelSettings(partition_rows=10, features=["x"])).rdd.getNumPartitions() for n in (30, 100)]
    assert counts == [4, 10]


def test_models_that_train_side_by_side_ship_the_package_once():
    shipped = []

    def add(archive):
        time.sleep(0.2)
        shipped.append(archive)

    context = SimpleNamespace(applicationId="side-by-side", addPyFile=add)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda _: ship_package(SimpleNamespace(sparkContext=context), haulcast), range(4)))
    assert len(shipped) == 1
