"""Recent-period slicing and KPIs (all input rows are made up)."""

import datetime as dt

from haulcast.operators import reports as rep
from haulcast.operators import timeline as tl
from tests.tables import D, entry_rows, log_rows, series


def _timeline(spark, rows):
    current = tl.upsert_entries(tl.check_submissions(entry_rows(spark, [])))
    return tl.build_timeline(tl.clean_daily_log(log_rows(spark, rows)), current)


def test_trailing_days_cut_depends_on_time_of_day(spark):
    rows = [{"site_id": 1, "day": d, "production_kg": 1.0, "harvesters": 1} for d in (D(2024, 3, 1), D(2024, 3, 2), D(2024, 4, 1))]
    t = _timeline(spark, rows)
    noon = sorted(r.day for r in rep.trailing_days(t, dt.datetime(2024, 3, 31, 12)).collect())
    midnight = sorted(r.day for r in rep.trailing_days(t, dt.datetime(2024, 3, 31, 0)).collect())
    assert noon == [D(2024, 3, 2), D(2024, 4, 1)]
    assert midnight == [D(2024, 3, 1), D(2024, 3, 2), D(2024, 4, 1)]


def test_recent_period_falls_back_per_site(spark):
    old = series(1, D(2020, 1, 1), [1.0] * 40)
    recent = old + [{"site_id": 1, "day": D(2026, 12, 30), "production_kg": 2.0, "harvesters": 1}]
    as_of = dt.datetime(2027, 1, 9, 12)
    a = rep.recent_period(_timeline(spark, old), as_of).collect()
    assert len(a) == 30 and min(r.day for r in a) == D(2020, 1, 11)
    b = rep.recent_period(_timeline(spark, recent), as_of).collect()
    assert [r.day for r in b] == [D(2026, 12, 30)]
    both = rep.recent_period(_timeline(spark, recent + series(2, D(2020, 1, 1), [1.0] * 35)), as_of)
    assert both.filter("site_id = 2").count() == 30 and both.filter("site_id = 1").count() == 1


def test_period_summary_kpis(spark):
    rows = [
        {"site_id": 1, "day": D(2027, 1, d), "production_kg": p, "backlog_kg": b, "harvesters": 5}
        for d, (p, b) in enumerate([(100.0, 0.0), (200.0, 50.0), (300.0, None), (0.0, 0.0)], start=1)
    ]
    s = rep.period_summary(rep.recent_period(_timeline(spark, rows), dt.datetime(2027, 1, 9, 12))).first()
    assert s.productive_days == 3 and s.mean_production_kg == 200.0 and s.total_production_kg == 600.0
    assert s.zero_backlog_days == 1 and abs(s.zero_backlog_pct - 100 / 3) < 1e-9 and s.mean_backlog_kg == 25.0


def test_period_summary_without_productive_days(spark):
    rows = [{"site_id": 1, "day": D(2027, 1, 1), "production_kg": 0.0, "backlog_kg": 0.0, "harvesters": 5}]
    s = rep.period_summary(rep.recent_period(_timeline(spark, rows), dt.datetime(2027, 1, 9, 12))).first()
    assert (s.productive_days, s.mean_production_kg, s.total_production_kg, s.zero_backlog_days, s.zero_backlog_pct) == (0, 0.0, 0.0, 0, 0.0)
    assert s.mean_backlog_kg is None


def test_backlog_tracker_blanks_sites_without_readings(spark):
    rows = series(1, D(2027, 1, 1), [1000.0, 2000.0])
    got = rep.backlog_tracker(rep.recent_period(_timeline(spark, rows), dt.datetime(2027, 1, 9, 12))).collect()
    assert all(r.backlog_t is None and r.has_backlog is False for r in got)
    assert sorted(r.production_t for r in got) == [1.0, 2.0]
    assert {(r.zero_line_t, r.warn_line_t, r.critical_line_t) for r in got} == {(0.0, 10.0, 25.0)}


def test_site_ranking_ties_and_weeks_without_productive_days(spark):
    monday = D(2025, 12, 29)
    backlogs = {1: [5.0], 2: [0.0, None, 7.0], 3: [0.0, 0.0, 1.0, 2.0, 3.0, 4.0], 4: [0.0]}
    rows = [
        {"site_id": site, "day": monday + dt.timedelta(days=i), "production_kg": 10.0, "backlog_kg": b, "harvesters": 1}
        for site, values in backlogs.items()
        for i, b in enumerate(values)
    ]
    rows.append({"site_id": 5, "day": monday, "production_kg": 0.0, "backlog_kg": 0.0, "harvesters": 3})
    got = {r.site_id: (r.week_start, r.visit_rank) for r in rep.site_ranking(_timeline(spark, rows)).collect()}
    assert got == {1: (monday, 1), 2: (monday, 2), 3: (monday, 2), 4: (monday, 4)}


def test_rain_bands(spark):
    rain = [None, 0.0, 0.5, 10.0, 10.5, 30.0, 45.0]
    rows = [{"site_id": 1, "day": D(2026, 1, i + 1), "production_kg": 100.0 * (i + 1), "harvesters": 1, "rain_mm": r} for i, r in enumerate(rain)]
    got = {r.rain_band: (r.days, r.mean_production_kg) for r in rep.rain_impact(_timeline(spark, rows)).collect()}
    assert got == {"dry": (2, 150.0), "light": (2, 350.0), "heavy": (2, 550.0), "storm": (1, 700.0)}
