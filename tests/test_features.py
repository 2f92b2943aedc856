"""Window features and the next-day scoring row (all input rows are made up)."""

import datetime as dt
import math

from haulcast.operators import features as feat
from haulcast.operators import timeline as tl
from tests.tables import D, entry_rows, log_rows, plan_rows, series


def _timeline(spark, rows, corrected=False):
    current = tl.upsert_entries(tl.check_submissions(entry_rows(spark, [])))
    return tl.build_timeline(tl.clean_daily_log(log_rows(spark, rows)), current, corrected)


def test_trailing_mean_needs_every_value(spark):
    t = _timeline(spark, series(1, D(2026, 1, 1), [10.0, 20.0, 30.0, 40.0, None, 60.0]))
    got = [r.production_roll3 for r in feat.add_trailing_means(t).orderBy("day").collect()]
    assert got == [None, None, None, 20.0, 30.0, None]


def test_lags_step_over_missing_days(spark):
    rows = series(1, D(2026, 1, 1), [10.0, 20.0]) + series(1, D(2026, 1, 10), [30.0])
    got = [r.production_lag1 for r in feat.add_lags(_timeline(spark, rows)).orderBy("day").collect()]
    assert got == [None, 10.0, 20.0]


def test_calendar_uses_iso_weeks_and_monday_zero(spark):
    t = _timeline(spark, [{"site_id": 1, "day": D(2027, 1, 1), "production_kg": 1.0, "harvesters": 1}])
    r = feat.add_calendar(t).first()
    assert (r.month, r.iso_week, r.weekday) == (1, 53, 4)


def test_sites_do_not_leak_into_each_other(spark):
    a = series(1, D(2026, 1, 1), [10.0, 20.0, 30.0, 40.0])
    b = series(2, D(2026, 1, 1), [1000.0, 2000.0, 3000.0, 4000.0])
    alone = feat.feature_table(_timeline(spark, a)).orderBy("day").collect()
    both = feat.feature_table(_timeline(spark, a + b)).filter("site_id = 1").orderBy("day").collect()
    assert alone == both


def _plan(spark, target):
    return plan_rows(
        spark,
        [{"plan_id": 1, "site_id": 1, "target_day": target, "planned_at": dt.datetime(2026, 1, 1),
          "rain_mm": 2.0, "harvesters": 80, "trips": 12, "relay_pct": 30.0, "weigh_hour": 1.5}],
    ).drop("plan_id", "planned_at")


def test_next_day_features_default_form(spark):
    t = _timeline(spark, series(1, D(2026, 1, 1), [10.0 * i for i in range(1, 9)]))
    target = D(2026, 1, 9)
    r = feat.next_day_features(_plan(spark, target), t, target).first()
    assert (r.production_lag1, r.production_lag2, r.production_lag3) == (80.0, 70.0, 60.0)
    assert r.production_roll3 == 60.0 and r.production_roll7 == 40.0
    assert math.isclose(r.log_production, math.log(81))
    assert r.weigh_hour_adj == 1.5 and r.rain_flag == 1
    assert (r.month, r.iso_week, r.weekday) == (1, 2, 4)


def test_next_day_features_corrected_form(spark):
    rows = series(1, D(2026, 1, 1), [10.0 * i for i in range(1, 9)]) + [
        {"site_id": 1, "day": D(2026, 1, 20), "production_kg": 5.0, "harvesters": 1}
    ]
    t = _timeline(spark, rows, corrected=True)
    target = D(2026, 1, 9)
    r = feat.next_day_features(_plan(spark, target), t, target, corrected=True).first()
    assert r.production_lag1 == 80.0
    assert r.production_roll3 == 70.0 and r.production_roll7 == 50.0
    assert math.isclose(r.log_production, math.log(81))
    assert r.weigh_hour_adj == 25.5


def test_corrected_log_production_uses_previous_row(spark):
    t = _timeline(spark, series(1, D(2026, 1, 1), [80.0, 10.0]))
    rows = feat.feature_table(t, corrected=True).orderBy("day").collect()
    assert rows[0].log_production is None and math.isclose(rows[1].log_production, math.log(81))


def test_training_rows_skip_first_seven(spark):
    t = _timeline(spark, series(1, D(2026, 1, 1), [float(i) for i in range(1, 11)], backlog_kg=1.0, trips=3, relay_pct=1.0, rain_mm=0.0, weigh_hour=12.0))
    rows = feat.training_rows(feat.feature_table(t)).orderBy("day").collect()
    assert [r.day for r in rows] == [D(2026, 1, d) for d in (8, 9, 10)]


def test_corrected_features_ignore_same_day_and_later_actuals(spark):
    """Changing a day's and later days' (positive) production leaves that day's corrected features unchanged."""
    import random

    rng = random.Random(11)
    base = [float(rng.randint(1, 9) * 1000) for _ in range(20)]
    changed = base[:12] + [float(rng.randint(1, 9) * 1000) for _ in range(8)]
    derived = [c for c in feat.FEATURES if c.endswith(("_lag1", "_lag2", "_lag3", "_roll3", "_roll7")) or c == "log_production"]

    def rows_up_to_day_12(productions):
        t = _timeline(spark, series(1, D(2026, 1, 1), productions, backlog_kg=1.0), corrected=True)
        return [tuple(r) for r in feat.feature_table(t, corrected=True).filter("day <= date'2026-01-13'").orderBy("day").select(*derived).collect()]

    assert rows_up_to_day_12(base) == rows_up_to_day_12(changed)
