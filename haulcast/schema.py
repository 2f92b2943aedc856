"""Table schemas, column names and the defaults every job shares."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Series key: one operating site.
KEYS = ["site_id"]

# Value columns of a daily-log row, in table order.
LOG_VALUE_COLUMNS = [
    "production_kg",
    "backlog_kg",
    "harvesters",
    "trips",
    "relay_pct",
    "rain_mm",
    "weigh_hour",
    "kg_per_trip",
]

DAILY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType(), False),
        T.StructField("day", T.DateType(), False),
        T.StructField("production_kg", T.DoubleType()),
        T.StructField("backlog_kg", T.DoubleType()),
        T.StructField("harvesters", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("relay_pct", T.DoubleType()),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("weigh_hour", T.DoubleType()),
        T.StructField("kg_per_trip", T.DoubleType()),
    ]
)

ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("site_id", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampNTZType(), False),
        T.StructField("day", T.StringType()),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("harvesters", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("relay_pct", T.DoubleType()),
        T.StructField("weigh_hour", T.DoubleType()),
        T.StructField("production_kg", T.DoubleType()),
        T.StructField("backlog_kg", T.DoubleType()),
    ]
)

PLANS_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.LongType(), False),
        T.StructField("site_id", T.LongType(), False),
        T.StructField("target_day", T.DateType(), False),
        T.StructField("planned_at", T.TimestampNTZType(), False),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("harvesters", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("relay_pct", T.DoubleType()),
        T.StructField("weigh_hour", T.DoubleType()),
    ]
)

SCORE_TYPE = T.StructType([T.StructField("model", T.StringType()), T.StructField("r2", T.DoubleType())])

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("corrected", T.BooleanType()),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("features", T.ArrayType(T.StringType()), False),
        T.StructField("scores", T.ArrayType(SCORE_TYPE)),
    ]
)

# Value columns of a form submission, in form order.
ENTRY_VALUE_COLUMNS = [
    "rain_mm",
    "harvesters",
    "trips",
    "relay_pct",
    "weigh_hour",
    "production_kg",
    "backlog_kg",
]

# Values the form fills in when a field is left empty.
FORM_DEFAULTS = {
    "rain_mm": 0.0,
    "harvesters": 90,
    "trips": 20,
    "relay_pct": 37.0,
    "weigh_hour": 13.5,
    "production_kg": 0.0,
    "backlog_kg": 0.0,
}

# Form limits: every value at least 0, relay share at most 100, hour at most 24.
RELAY_MAX = 100.0
HOUR_MAX = 24.0

# Timeline columns: the log's columns plus the derived hour and rain flag.
TIMELINE_COLUMNS = ["site_id", "day"] + LOG_VALUE_COLUMNS + ["weigh_hour_adj", "rain_flag"]

# The 20 model inputs, in vector order.
FEATURES = [
    "harvesters",
    "relay_pct",
    "rain_mm",
    "trips",
    "weigh_hour_adj",
    "rain_flag",
    "production_lag1",
    "production_lag2",
    "production_lag3",
    "backlog_lag1",
    "backlog_lag2",
    "backlog_lag3",
    "production_roll3",
    "production_roll7",
    "backlog_roll3",
    "backlog_roll7",
    "month",
    "iso_week",
    "weekday",
    "log_production",
]
LABEL = "production_kg"

# Model families, in tie-break order.
MODEL_NAMES = ["ridge", "forest", "boosted"]

# Alert thresholds for unhauled fruit, in kg.
WARN_KG = 10_000.0
CRITICAL_KG = 25_000.0

# Hours strictly between 0 and this cutoff are after midnight.
AFTER_MIDNIGHT_CUTOFF = 3.0

LAGS = (1, 2, 3)
ROLL_SIZES = (3, 7)
MIN_TRAINING_ROWS = 20
N_FOLDS = 5
RECENT_DAYS = 30
RECENT_ROWS = 30

DEFAULT_AS_OF = _dt.datetime(2027, 1, 9, 12, 0, 0)
