"""The submission stream equals the batch upsert, whatever the batches (all submissions are made up)."""

import datetime as dt
import os

from haulcast.operators import timeline as tl
from tests.tables import entry_rows

SUBMISSIONS = [
    {"seq": 5, "site_id": 1, "day": "2026-03-05", "trips": 5},
    {"seq": 1, "site_id": 1, "day": "2026-03-05", "trips": 1},
    {"seq": 3, "site_id": 2, "day": None, "submitted_at": dt.datetime(2026, 3, 4, 9), "production_kg": 700.0},
    {"seq": 2, "site_id": 1, "day": "2026-03-06", "relay_pct": 150.0},
    {"seq": 4, "site_id": 1, "day": "n/a"},
    {"seq": 6, "site_id": 1, "day": "2026-03-05", "trips": -2},
    {"seq": 5, "site_id": 1, "day": "2026-03-05", "trips": 5},
    {"seq": 7, "site_id": 2, "day": "2026-03-05", "production_kg": 10.0},
]


def _write_batches(spark, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(parts):
        entry_rows(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _expected(spark):
    return sorted(tuple(r) for r in tl.upsert_entries(tl.check_submissions(entry_rows(spark, SUBMISSIONS))).collect())


class Crash(Exception):
    pass


def _folder_of_tables(spark, scratch):
    """A folder with small made-up daily_log, entries and plans tables."""
    from tests.tables import D, log_rows, plan_rows, series

    folder = os.path.join(scratch, "tables")
    log = series(1, D(2026, 12, 1), [100.0, 0.0, 300.0], backlog_kg=0.0, trips=3, kg_per_trip=50.0) + series(
        2, D(2020, 1, 1), [5.0] * 35, backlog_kg=1.0, trips=2, kg_per_trip=10.0
    )
    log_rows(spark, log).write.parquet(os.path.join(folder, "daily_log.parquet"))
    entry_rows(spark, SUBMISSIONS).write.parquet(os.path.join(folder, "entries.parquet"))
    plan_rows(
        spark,
        [{"plan_id": 1, "site_id": 1, "target_day": D(2027, 1, 10), "planned_at": dt.datetime(2027, 1, 9, 7), "trips": 4}],
    ).write.parquet(os.path.join(folder, "plans.parquet"))
    return folder


def test_refresh_outputs_equals_batch_summary(spark, scratch):
    from haulcast import jobs

    folder = _folder_of_tables(spark, scratch)
    streamed = sorted(tuple(r) for r in jobs.refresh_outputs_job(spark, folder).collect())
    batch = sorted(tuple(r) for r in jobs.period_summary_job(spark, folder).collect())
    assert streamed == batch


def test_retrain_triggers_are_valid_positive_actuals(spark, scratch):
    from haulcast import jobs

    folder = _folder_of_tables(spark, scratch)
    assert sorted(r.seq for r in jobs.retrain_on_actuals_job(spark, folder).collect()) == [3, 7]


def test_refresh_covers_untouched_sites_from_the_first_batch(spark, scratch):
    from haulcast import jobs
    from tests.tables import D, log_rows, series

    folder = _folder_of_tables(spark, scratch)
    extra = os.path.join(scratch, "tables", "daily_log.parquet")
    log_rows(spark, series(3, D(2026, 12, 20), [50.0, 60.0], backlog_kg=0.0)).write.mode("append").parquet(extra)
    streamed = sorted(tuple(r) for r in jobs.refresh_outputs_job(spark, folder).collect())
    batch = sorted(tuple(r) for r in jobs.period_summary_job(spark, folder).collect())
    assert streamed == batch and {r[0] for r in streamed} == {1, 2, 3}


def test_refresh_over_several_batches_keeps_untouched_sites(spark, scratch):
    from haulcast import jobs
    from tests.tables import D, log_rows, series

    folder = _folder_of_tables(spark, scratch)
    log_rows(spark, series(3, D(2026, 12, 20), [50.0, 60.0], backlog_kg=0.0)).write.mode("append").parquet(
        os.path.join(folder, "daily_log.parquet")
    )
    entries = os.path.join(folder, "entries.parquet")
    for i, part in enumerate([SUBMISSIONS[:2], SUBMISSIONS[2:5], SUBMISSIONS[5:]]):
        entry_rows(spark, part).coalesce(1).write.mode("append").parquet(entries)
    streamed = sorted(tuple(r) for r in jobs.refresh_outputs_job(spark, folder, max_files_per_trigger=1).collect())
    batch = sorted(tuple(r) for r in jobs.period_summary_job(spark, folder).collect())
    assert streamed == batch and {r[0] for r in streamed} == {1, 2, 3}
