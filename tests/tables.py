"""Small hand-built tables in the stored schemas, for edge-case tests.

Every value in them is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from haulcast.schema import DAILY_LOG_SCHEMA, ENTRIES_SCHEMA, PLANS_SCHEMA

D = dt.date


def log_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Daily-log rows; unspecified values are NULL."""
    names = [f.name for f in DAILY_LOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], DAILY_LOG_SCHEMA)


def entry_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Form submissions; ``submitted_at`` defaults to 2026-03-01 08:00."""
    names = [f.name for f in ENTRIES_SCHEMA.fields]
    base = {"submitted_at": dt.datetime(2026, 3, 1, 8, 0)}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], ENTRIES_SCHEMA)


def plan_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in PLANS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PLANS_SCHEMA)


def series(site: int, start: dt.date, productions: list[float | None], **values) -> list[dict]:
    """Consecutive daily-log rows of one site with the given productions and shared other values."""
    out = []
    for i, p in enumerate(productions):
        row = {"site_id": site, "day": start + dt.timedelta(days=i), "production_kg": p, "harvesters": 100}
        row.update(values)
        out.append(row)
    return out
