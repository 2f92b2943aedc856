"""Edge cases of cleaning, validation, upsert and timeline building (all input rows are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from haulcast.operators import timeline as tl
from tests.tables import D, entry_rows, log_rows


def test_drop_idle_days_keeps_rows_with_missing_values(spark):
    log = log_rows(
        spark,
        [
            {"site_id": 1, "day": D(2026, 1, d), "production_kg": p, "harvesters": h}
            for d, (p, h) in enumerate([(0.0, 0), (0.0, 5), (7.0, 0), (None, 0), (float("nan"), 0), (0.0, 0)], start=1)
        ],
    )
    kept = sorted(r.day.day for r in tl.drop_idle_days(log).collect())
    assert kept == [2, 3, 4, 5]


def test_weigh_hour_shift_bounds_are_strict(spark):
    hours = [0.0, 0.5, 2.75, 3.0, 24.0, None, float("nan")]
    log = log_rows(spark, [{"site_id": 1, "day": D(2026, 1, i + 1), "weigh_hour": h} for i, h in enumerate(hours)])
    got = [r.weigh_hour_adj for r in tl.adjust_weigh_hour(log).orderBy("day").collect()]
    assert got == [0.0, 24.5, 26.75, 3.0, 24.0, None, None]


def test_rain_flag_treats_missing_as_dry(spark):
    rain = [0.0, 0.1, None, -1.0, float("nan")]
    log = log_rows(spark, [{"site_id": 1, "day": D(2026, 1, i + 1), "rain_mm": r} for i, r in enumerate(rain)])
    assert [r.rain_flag for r in tl.flag_rain(log).orderBy("day").collect()] == [0, 1, 0, 0, 0]


def test_clean_log_reads_nan_as_null(spark):
    log = log_rows(spark, [{"site_id": 1, "day": D(2026, 1, 1), "production_kg": 5.0, "backlog_kg": float("nan")}])
    assert tl.clean_daily_log(log).first().backlog_kg is None


def test_parse_day_accepts_only_real_dates(spark):
    texts = ["2026-03-05", " 2026-03-05 ", "2026-03-05 00:00:00", "2026-03-05T07:30", None, "", "n/a", "31/12/2026", "2026-02-30", "tomorrow"]
    rows = entry_rows(spark, [{"seq": i, "site_id": 1, "day": t} for i, t in enumerate(texts)])
    got = {r.seq: (r.day, r.defaulted, r.parsed) for r in tl.parse_day(rows).collect()}
    assert got[0] == (D(2026, 3, 5), False, True)
    assert got[1] == (D(2026, 3, 5), False, True)
    assert got[2] == (D(2026, 3, 5), False, True)
    assert got[3] == (D(2026, 3, 5), False, True)
    assert got[4] == (D(2026, 3, 2), True, True)
    for i in range(5, 10):
        assert got[i] == (None, False, False), texts[i]


def test_validation_limits_are_inclusive_and_ordered(spark):
    rows = entry_rows(
        spark,
        [
            {"seq": 1, "site_id": 1, "day": "2026-03-05", "relay_pct": 100.0, "weigh_hour": 24.0},
            {"seq": 2, "site_id": 1, "day": "2026-03-05", "relay_pct": 100.1},
            {"seq": 3, "site_id": 1, "day": "2026-03-05", "weigh_hour": 24.25},
            {"seq": 4, "site_id": 1, "day": "n/a", "rain_mm": -1.0, "harvesters": -2, "backlog_kg": -3.0},
            {"seq": 4, "site_id": 1, "day": "n/a", "rain_mm": -1.0, "harvesters": -2, "backlog_kg": -3.0},
        ],
    )
    got = {r.seq: (r.violations, r.valid) for r in tl.validate_entries(rows).collect()}
    assert len(got) == 4
    assert got[1] == ([], True)
    assert got[2] == (["relay_pct"], False)
    assert got[3] == (["weigh_hour"], False)
    assert got[4] == (["day", "rain_mm", "harvesters", "backlog_kg"], False)


def test_form_defaults_fill_missing_values(spark):
    rows = entry_rows(spark, [{"seq": 1, "site_id": 1, "day": "2026-03-05"}])
    r = tl.validate_entries(rows).first()
    assert (r.rain_mm, r.harvesters, r.trips, r.relay_pct, r.weigh_hour, r.production_kg, r.backlog_kg) == (
        0.0, 90, 20, 37.0, 13.5, 0.0, 0.0,
    )


def test_upsert_latest_wins_and_first_place_is_kept(spark):
    rows = entry_rows(
        spark,
        [
            {"seq": 30, "site_id": 1, "day": "2026-03-05", "trips": 7},
            {"seq": 10, "site_id": 1, "day": "2026-03-05", "trips": 5},
            {"seq": 20, "site_id": 1, "day": "2026-03-06", "trips": 6},
            {"seq": 30, "site_id": 1, "day": "2026-03-05", "trips": 7},
            {"seq": 40, "site_id": 1, "day": "2026-03-05", "trips": -1},
        ],
    )
    current = tl.upsert_entries(tl.check_submissions(rows))
    got = {r.day: (r.seq, r.first_seq, r.trips) for r in current.collect()}
    assert got == {D(2026, 3, 5): (30, 10, 7), D(2026, 3, 6): (20, 20, 6)}
    order = {r.day: r.position for r in tl.newest_entries_first(current).collect()}
    assert order == {D(2026, 3, 6): 1, D(2026, 3, 5): 2}


def test_upsert_is_idempotent(spark):
    rows = entry_rows(
        spark,
        [{"seq": s, "site_id": 1 + s % 2, "day": f"2026-03-0{1 + s % 3}", "trips": s} for s in range(1, 12)],
    )
    once = tl.upsert_entries(tl.check_submissions(rows))
    again_input = once.select(
        "seq", "site_id", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("submitted_at"),
        F.col("day").cast("string").alias("day"), "rain_mm", "harvesters", "trips", "relay_pct", "weigh_hour",
        "production_kg", "backlog_kg", "first_seq",
    )
    twice = tl.upsert_entries(tl.check_submissions(again_input))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_timeline_log_wins_and_idle_day_comes_from_entry(spark):
    log = log_rows(
        spark,
        [
            {"site_id": 1, "day": D(2026, 3, 5), "production_kg": 100.0, "harvesters": 10, "weigh_hour": 1.0},
            {"site_id": 1, "day": D(2026, 3, 5), "production_kg": 90.0, "harvesters": 10},
            {"site_id": 1, "day": D(2026, 3, 6), "production_kg": 0.0, "harvesters": 0},
        ],
    )
    entries = entry_rows(
        spark,
        [
            {"seq": 1, "site_id": 1, "day": "2026-03-05", "production_kg": 500.0},
            {"seq": 2, "site_id": 1, "day": "2026-03-06", "production_kg": 600.0, "weigh_hour": 1.5},
        ],
    )
    current = tl.upsert_entries(tl.check_submissions(entries))
    t = {r.day: r for r in tl.build_timeline(tl.clean_daily_log(log), current).collect()}
    assert t[D(2026, 3, 5)].production_kg == 90.0 and t[D(2026, 3, 5)].source == "log"
    assert t[D(2026, 3, 6)].production_kg == 600.0 and t[D(2026, 3, 6)].source == "entry"
    assert t[D(2026, 3, 6)].weigh_hour_adj == 1.5
    c = {r.day: r for r in tl.build_timeline(tl.clean_daily_log(log), current, corrected=True).collect()}
    assert c[D(2026, 3, 6)].weigh_hour_adj == 25.5


def test_corrected_timeline_skips_plan_entries(spark):
    log = log_rows(spark, [{"site_id": 1, "day": D(2026, 3, 5), "production_kg": 100.0, "harvesters": 10}])
    entries = entry_rows(
        spark,
        [
            {"seq": 1, "site_id": 1, "day": "2026-03-06", "production_kg": 800.0},
            {"seq": 2, "site_id": 1, "day": "2026-03-06", "production_kg": 0.0},
        ],
    )
    current = tl.upsert_entries(tl.check_submissions(entries))
    days = [r.day for r in tl.build_timeline(tl.clean_daily_log(log), current, corrected=True).collect()]
    assert days == [D(2026, 3, 5)]


def test_timeline_ignores_input_order(spark):
    rows = [
        {"site_id": 1, "day": D(2026, 3, 5), "production_kg": p, "harvesters": h, "backlog_kg": b}
        for p, h, b in [(100.0, 10, None), (100.0, 10, 5.0), (90.0, None, 1.0), (None, 3, 2.0)]
    ]
    a = tl.build_timeline(tl.clean_daily_log(log_rows(spark, rows)), tl.upsert_entries(tl.check_submissions(entry_rows(spark, []))))
    b = tl.build_timeline(
        tl.clean_daily_log(log_rows(spark, list(reversed(rows))).repartition(3)),
        tl.upsert_entries(tl.check_submissions(entry_rows(spark, []))),
    )
    assert a.collect() == b.collect()
    assert a.first().production_kg is None
