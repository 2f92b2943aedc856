"""Plan defaults, capacity and the fleet check (all input rows are made up)."""

import datetime as dt

from pyspark.sql import functions as F
from haulcast.operators import timeline as tl
from haulcast.plans import haulage as hp
from tests.tables import D, log_rows, plan_rows


def test_default_plan_truncates_median_counts(spark):
    log = log_rows(
        spark,
        [
            {"site_id": 1, "day": D(2026, 1, 1), "production_kg": 1.0, "harvesters": 91, "trips": 3, "relay_pct": 10.0, "weigh_hour": 1.0},
            {"site_id": 1, "day": D(2026, 1, 2), "production_kg": 1.0, "harvesters": 92, "trips": 4, "relay_pct": 20.0, "weigh_hour": 13.0},
        ],
    )
    r = hp.default_plan(tl.clean_daily_log(log)).first()
    assert (r.rain_mm, r.harvesters, r.trips, r.relay_pct, r.weigh_hour) == (0.0, 91, 3, 15.0, 19.0)


def test_capacity_is_median_of_positive_loads(spark):
    loads = [0.0, 4000.0, 5000.0, 9000.0, None, float("nan"), -5.0]
    log = log_rows(spark, [{"site_id": 1, "day": D(2026, 1, i + 1), "production_kg": 1.0, "kg_per_trip": v} for i, v in enumerate(loads)])
    assert hp.trip_capacity(tl.clean_daily_log(log)).first().capacity_kg == 5000.0


def test_resolve_plan_prefers_latest_plan_and_fills_gaps(spark):
    target = D(2026, 1, 10)
    log = log_rows(spark, [{"site_id": s, "day": D(2026, 1, 1), "production_kg": 1.0, "harvesters": 50, "trips": 7, "relay_pct": 5.0, "weigh_hour": 9.0} for s in (1, 2)])
    plans = plan_rows(
        spark,
        [
            {"plan_id": 1, "site_id": 1, "target_day": target, "planned_at": dt.datetime(2026, 1, 9, 8), "trips": 9, "harvesters": 60},
            {"plan_id": 3, "site_id": 1, "target_day": target, "planned_at": dt.datetime(2026, 1, 9, 9), "trips": 11},
            {"plan_id": 2, "site_id": 1, "target_day": target, "planned_at": dt.datetime(2026, 1, 9, 9), "trips": 10},
            {"plan_id": 4, "site_id": 2, "target_day": D(2026, 1, 11), "planned_at": dt.datetime(2026, 1, 9, 9), "trips": 99},
        ],
    )
    clean = tl.clean_daily_log(log)
    got = {r.site_id: r for r in hp.resolve_plan(clean.select("site_id").distinct(), hp.default_plan(clean), plans, target).collect()}
    assert (got[1].trips, got[1].harvesters, got[1].from_plan) == (11, 50, True)
    assert (got[2].trips, got[2].from_plan) == (7, False)


def _plan(spark, forecast, capacity, trips):
    f = spark.createDataFrame([(1, forecast)], "site_id long, forecast_kg double")
    c = spark.createDataFrame([(1, capacity)], "site_id long, capacity_kg double")
    r = spark.createDataFrame([(1, D(2026, 1, 10), trips)], "site_id long, target_day date, trips long")
    return hp.haulage_plan(f, c, r).first()


def test_haulage_plan_examples(spark):
    a = _plan(spark, 100_000.0, 5000.0, 20)
    assert (a.trips_needed, a.trip_gap, a.expected_backlog_kg, a.level) == (20, 0, 0.0, "zero")
    b = _plan(spark, 100_001.0, 5000.0, 20)
    assert (b.trips_needed, b.trip_gap, b.expected_backlog_kg, b.level, b.color) == (21, -1, 5000.0, "safe", "green")
    c = _plan(spark, 100_000.0, None, 20)
    assert (c.trips_needed, c.trip_gap, c.expected_backlog_kg, c.level) == (0, 20, 0.0, "zero")
    d = _plan(spark, None, 5000.0, 20)
    assert (d.trips_needed, d.trip_gap, d.expected_backlog_kg, d.level) == (None, None, None, None)


def test_trips_needed_law(spark):
    rows = [(float(p), 5000.0) for p in (1, 4999, 5000, 5001, 100_000, 100_001, 123_456)]
    df = spark.createDataFrame(rows, "p double, cap double").select("p", "cap", hp.needed_trips(F.col("p"), F.col("cap")).alias("n"))
    for r in df.collect():
        assert (r.n - 1) * r.cap < r.p <= r.n * r.cap


def test_weekly_fleet_check_counts_short_days(spark):
    fleet = spark.createDataFrame(
        [(1, D(2026, 3, 2), 100.0, 5, 4), (1, D(2026, 3, 3), 100.0, 5, 6), (1, D(2026, 3, 4), None, 5, None), (1, D(2026, 3, 9), 1.0, 2, 1)],
        "site_id long, day date, production_kg double, trips long, trips_needed long",
    ).withColumn("source", F.lit("log"))
    plans = plan_rows(
        spark,
        [
            {"plan_id": 1, "site_id": 1, "target_day": D(2026, 3, 3), "planned_at": dt.datetime(2026, 3, 2, 7), "trips": 9},
            {"plan_id": 2, "site_id": 1, "target_day": D(2026, 3, 3), "planned_at": dt.datetime(2026, 3, 2, 9), "trips": 5},
            {"plan_id": 3, "site_id": 1, "target_day": D(2026, 3, 2), "planned_at": dt.datetime(2026, 3, 1, 9), "trips": 4},
        ],
    )
    got = {r.iso_week: r for r in hp.weekly_fleet_check(fleet, hp.plans_by_day(plans)).collect()}
    w10 = got[10]
    assert (w10.days, w10.planned_days, w10.trips_run, w10.trips_planned, w10.trips_needed, w10.short_days) == (2, 2, 10, 9, 10, 1)
    assert (got[11].planned_days, got[11].trips_planned, got[11].short_days) == (0, None, 0)


def test_plan_accuracy_uses_log_days_only(spark):
    timeline = spark.createDataFrame(
        [(1, D(2026, 3, 2), 100, 5, "log"), (1, D(2026, 3, 3), 90, 7, "log"), (1, D(2026, 3, 4), 80, 1, "entry")],
        "site_id long, day date, harvesters long, trips long, source string",
    )
    plans = plan_rows(
        spark,
        [
            {"plan_id": 1, "site_id": 1, "target_day": D(2026, 3, 2), "planned_at": dt.datetime(2026, 3, 1, 9), "harvesters": 96, "trips": 6},
            {"plan_id": 2, "site_id": 1, "target_day": D(2026, 3, 3), "planned_at": dt.datetime(2026, 3, 2, 9), "harvesters": 90, "trips": 5},
            {"plan_id": 3, "site_id": 1, "target_day": D(2026, 3, 4), "planned_at": dt.datetime(2026, 3, 3, 9), "harvesters": 10, "trips": 1},
        ],
    )
    r = hp.plan_accuracy(timeline, hp.plans_by_day(plans)).first()
    assert (r.planned_days, r.harvesters_mae, r.trips_mae, r.trips_met_pct) == (2, 2.0, 1.5, 50.0)


def test_trips_needed_on_exact_multiples(spark):
    loads = [(n, cap) for n in range(1, 60) for cap in (4999.9, 5012.3, 0.1, 7333.37)]
    rows = spark.createDataFrame([(n * cap, cap) for n, cap in [(15, 4999.9), *loads]], "amount double, cap double")
    got = rows.withColumn("n", hp.needed_trips(F.col("amount"), F.col("cap"))).collect()
    assert got[0].n == 15
    assert all((r.n - 1) * r.cap < r.amount <= r.n * r.cap for r in got)


def test_a_plan_entry_is_no_recorded_day(spark):
    row = "site_id long, day date, production_kg double, trips long, capacity_kg double, trips_needed long, source string"
    fleet = spark.createDataFrame(
        [(1, D(2026, 3, 2), 9000.0, 2, 5000.0, 2, "log"), (1, D(2026, 3, 3), 0.0, 9, 5000.0, 0, "entry"), (1, D(2026, 3, 4), 4000.0, 1, 5000.0, 1, "entry")], row
    )
    week = hp.weekly_fleet_check(fleet, hp.plans_by_day(plan_rows(spark, []))).first()
    assert (week.days, week.trips_run) == (2, 3)
