"""Audit of the daily log and of entered actuals (all input rows are made up)."""

import datetime as dt

from haulcast.operators import audit
from haulcast.operators import timeline as tl
from tests.tables import D, entry_rows, log_rows, series

FULL = {"backlog_kg": 0.0, "harvesters": 5, "trips": 2, "relay_pct": 100.0, "rain_mm": 0.0, "weigh_hour": 24.0, "kg_per_trip": 50.0}


def test_audit_lists_each_problem_of_a_day(spark):
    rows = series(1, D(2026, 1, 1), [100.0, 100.0, 100.0], **FULL)
    rows += [{**rows[1]}, {**rows[2], "backlog_kg": None, "trips": -1}, {**rows[0], "day": D(2026, 1, 6), "production_kg": 501.0, "rain_mm": float("nan")}]
    got = {(r.day.day, r.problem): r.affected for r in audit.audit_daily_log(log_rows(spark, rows)).collect()}
    assert got == {
        (2, "repeated_row"): [],
        (3, "conflicting_rows"): ["backlog_kg", "trips"],
        (3, "missing_value"): ["backlog_kg"],
        (3, "out_of_limits"): ["trips"],
        (4, "missing_day"): [],
        (5, "missing_day"): [],
        (6, "missing_value"): ["rain_mm"],
        (6, "suspect_production"): ["production_kg"],
    }
    assert audit.audit_daily_log(log_rows(spark, [])).isEmpty()


def test_reconciled_days_by_status(spark):
    logged = series(1, D(2026, 1, 1), [0.0, 50.0, None, 50.0, 50.0], backlog_kg=3.0)
    entered = [(1, 9.0, 3.0), (2, 50.0, 3.0), (3, 0.0, 0.0), (4, 0.0, 7.0), (5, 50.0, 4.0), (6, 8.0, 0.0), (7, 8.0, 0.0)]
    entries = [{"seq": d, "site_id": 1, "day": f"2026-01-0{d}", "production_kg": p, "backlog_kg": b} for d, p, b in entered]
    current = tl.upsert_entries(tl.check_submissions(entry_rows(spark, entries)))
    got = {r.day.day: (r.status, r.production_diff_kg, r.entry_backlog_kg) for r in audit.reconcile_actuals(current, log_rows(spark, logged), dt.datetime(2026, 1, 7, 12)).collect()}
    assert got == {
        1: ("differ", 9.0, 3.0),
        2: ("agree", 0.0, 3.0),
        3: ("open", None, None),
        4: ("log_only", None, None),
        5: ("differ", 0.0, 4.0),
        6: ("entry_only", None, 0.0),
    }
