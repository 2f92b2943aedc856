"""Checks of the recorded days: faults of the daily log, and entries' actuals against it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.functions.values import nan_to_null
from haulcast.schema import DAILY_LOG_SCHEMA, HOUR_MAX, KEYS, LOG_VALUE_COLUMNS, RELAY_MAX

#: Production above so many times the site's median is suspect, such as a typed extra zero.
SUSPECT_TIMES = 5.0

_UPPER = {"relay_pct": RELAY_MAX, "weigh_hour": HOUR_MAX}


def _stored(log: DataFrame) -> DataFrame:
    """The log's own columns, NaN read as NULL."""
    kinds = {f.name: f.dataType for f in DAILY_LOG_SCHEMA.fields}
    values = [nan_to_null(c).alias(c) if isinstance(kinds[c], T.DoubleType) else F.col(c) for c in LOG_VALUE_COLUMNS]
    return log.select(*KEYS, "day", *values)


def _where(conditions: dict[str, Column]) -> Column:
    """Names of the columns whose condition holds, in table order."""
    return F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in conditions.items()]))


def audit_daily_log(log: DataFrame, suspect_times: float = SUSPECT_TIMES) -> DataFrame:
    """One row per site, day and problem of the log as stored, with the columns concerned.

    ``missing_day`` (between the site's first and last), ``repeated_row`` (equal in every column),
    ``conflicting_rows`` (a day's rows differ), ``missing_value``, ``out_of_limits`` and
    ``suspect_production`` (above ``suspect_times`` the site's median positive production).  Equal
    rows are counted first, so a day keeps one row however often it was exported.
    """
    rows = _stored(log)
    typical = rows.where("production_kg > 0").groupBy(*KEYS).agg(F.median("production_kg").alias("_typical"))
    low, high, some = ({c: F.col(f"_{what}_{c}") for c in LOG_VALUE_COLUMNS} for what in ("min", "max", "nulls"))
    days = (
        rows.groupBy(*KEYS, "day", *LOG_VALUE_COLUMNS)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*KEYS, "day")
        .agg(
            F.max("_copies").alias("_copies"),
            *[F.min(c).alias(f"_min_{c}") for c in LOG_VALUE_COLUMNS],
            *[F.max(c).alias(f"_max_{c}") for c in LOG_VALUE_COLUMNS],
            *[F.bool_or(F.col(c).isNull()).alias(f"_nulls_{c}") for c in LOG_VALUE_COLUMNS],
        )
        .withColumn("_next", F.lead("day").over(Window.partitionBy(*KEYS).orderBy("day")))
        .join(typical, KEYS, "left")
    )
    none = F.array().cast("array<string>")
    problems = {
        "conflicting_rows": _where({c: (low[c] < high[c]) | (some[c] & low[c].isNotNull()) for c in LOG_VALUE_COLUMNS}),
        "missing_value": _where(some),
        "out_of_limits": _where({c: (low[c] < 0) | (high[c] > _UPPER[c]) if c in _UPPER else low[c] < 0 for c in LOG_VALUE_COLUMNS}),
        "suspect_production": _where({"production_kg": high["production_kg"] > F.lit(float(suspect_times)) * F.col("_typical")}),
    }

    def problem(name: str, affected: Column, day: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(name).alias("problem"), affected.alias("affected"))

    found = F.array(
        F.when(F.col("_copies") > 1, problem("repeated_row", none, F.col("day"))),
        *[F.when(F.size(affected) > 0, problem(name, affected, F.col("day"))) for name, affected in problems.items()],
    )
    gap = F.when(F.col("_next") > F.date_add("day", 1), F.sequence(F.date_add("day", 1), F.date_sub("_next", 1)))
    missing = F.transform(F.coalesce(gap, F.array().cast("array<date>")), lambda day: problem("missing_day", none, day))
    return days.select(*KEYS, F.inline(F.concat(F.array_compact(found), missing)))


def reconcile_actuals(current: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current entries of days before ``as_of`` next to what the daily log recorded.

    An entry with production 0 is not filled in yet.  Of a day's log rows the smallest reading counts.
    ``status`` is open (no production on either side), log_only, entry_only, differ or agree; backlogs
    are compared where both sides have one.
    """
    logged = _stored(log).groupBy(*KEYS, "day").agg(F.min("production_kg").alias("log_production_kg"), F.min("backlog_kg").alias("log_backlog_kg"))
    filled = F.col("production_kg") != 0
    entered = current.where(F.col("day") < F.lit(as_of.date())).select(
        *KEYS, "day", F.when(filled, F.col("production_kg")).alias("entry_production_kg"), F.when(filled, F.col("backlog_kg")).alias("entry_backlog_kg")
    )
    entry, recorded = F.col("entry_production_kg"), F.col("log_production_kg")
    differ = (entry != recorded) | F.coalesce(F.col("entry_backlog_kg") != F.col("log_backlog_kg"), F.lit(False))
    status = (
        F.when(entry.isNull() & recorded.isNull(), "open")
        .when(entry.isNull(), "log_only")
        .when(recorded.isNull(), "entry_only")
        .when(differ, "differ")
        .otherwise("agree")
    )
    return entered.join(logged, [*KEYS, "day"], "left").select(
        *KEYS,
        "day",
        "entry_production_kg",
        "log_production_kg",
        (entry - recorded).alias("production_diff_kg"),
        "entry_backlog_kg",
        "log_backlog_kg",
        status.alias("status"),
    )
