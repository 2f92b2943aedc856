"""Model inputs: lags, trailing means, calendar and log production per site.

Every window counts timeline rows in day order within one site, so missing
days are stepped over.  All features of a table are produced by one
``select`` over one window specification, which Spark evaluates in a single
sort of each site's rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.dates import iso_week, month, weekday
from haulcast.operators.timeline import adjusted_hour, rain_flag
from haulcast.schema import FEATURES, KEYS, LABEL, LAGS, ROLL_SIZES

SERIES = {"production": "production_kg", "backlog": "backlog_kg"}


def _by_day(keys: list[str] = KEYS) -> Window:
    return Window.partitionBy(*keys).orderBy("day")


def full_mean(col: str, first: int, last: int, size: int, keys: list[str] = KEYS) -> Column:
    """Mean of ``col`` over rows ``first..last`` relative to the current one.

    NULL unless all ``size`` rows exist and hold a value.
    """
    frame = _by_day(keys).rowsBetween(first, last)
    return F.when(F.count(col).over(frame) == size, F.avg(col).over(frame))


def lag_columns(keys: list[str] = KEYS) -> list[Column]:
    w = _by_day(keys)
    return [
        F.lag(src, k).over(w).alias(f"{name}_lag{k}") for name, src in SERIES.items() for k in LAGS
    ]


def trailing_mean_columns(keys: list[str] = KEYS) -> list[Column]:
    """Means of the previous 3 and 7 rows, excluding the current one."""
    return [
        full_mean(src, -n, -1, n, keys).alias(f"{name}_roll{n}") for name, src in SERIES.items() for n in ROLL_SIZES
    ]


def calendar_columns(day: Column) -> list[Column]:
    return [month(day).alias("month"), iso_week(day).alias("iso_week"), weekday(day).alias("weekday")]


def log_production(corrected: bool = False, keys: list[str] = KEYS) -> Column:
    """ln(1 + production) of the same row, or of the previous row when ``corrected``.

    The same-row form leaks the label into training; the previous-row form
    matches what is known when the next day is scored.
    """
    if corrected:
        return F.log1p(F.lag("production_kg", 1).over(_by_day(keys)))
    return F.log1p(F.col("production_kg"))


def add_lags(timeline: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return timeline.select(*keys, "day", *lag_columns(keys))


def add_trailing_means(timeline: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return timeline.select(*keys, "day", *trailing_mean_columns(keys))


def add_calendar(timeline: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return timeline.select(*keys, "day", *calendar_columns(F.col("day")))


def add_log_production(timeline: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Both log-production forms: ``log_production`` (same row) and ``log_production_prev``."""
    return timeline.select(
        *keys,
        "day",
        log_production(False, keys).alias("log_production"),
        log_production(True, keys).alias("log_production_prev"),
    )


def feature_table(timeline: DataFrame, corrected: bool = False, keys: list[str] = KEYS) -> DataFrame:
    """Timeline columns plus the 14 derived features of every row."""
    return timeline.select(
        *timeline.columns,
        *lag_columns(keys),
        *trailing_mean_columns(keys),
        *calendar_columns(F.col("day")),
        log_production(corrected, keys).alias("log_production"),
    )


def complete() -> Column:
    """Whether a feature row has its day, all 20 features and the label; NaN counts as missing."""
    return reduce(and_, (F.col(c).isNotNull() & ~F.isnan(c) for c in [*FEATURES, LABEL]), F.col("day").isNotNull())


def training_rows(features: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Rows with all 20 features, the label and the day present; a site's first 7 rows never qualify."""
    return features.select(*keys, "day", *FEATURES, LABEL).filter(complete())


def latest_row(df: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Each site's row with the latest day, whatever that day is.

    A max over ``day`` combined per task before the shuffle; ``day`` is unique
    per site in a timeline, so the pick is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col("day")).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])
    )


# Rows the scoring row can look back on: L and the 7 before it (the longest trailing mean).
SCORING_HISTORY_ROWS = 1 + max(ROLL_SIZES)


def newest_rows(df: DataFrame, n: int, keys: list[str] = KEYS) -> DataFrame:
    """Each site's ``n`` rows with the latest days.

    A rank filter: Spark keeps a per-task top-n before the shuffle, so only
    ``n`` rows per site and task move, however long the site's history is.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    return df.withColumn("_newest", F.row_number().over(w)).filter(F.col("_newest") <= n).drop("_newest")


def _scoring_state(timeline: DataFrame, corrected: bool, before: dt.date | None, keys: list[str]) -> DataFrame:
    """Per site, what the scoring row copies from the last usable timeline row L.

    Only L and the rows its lags and trailing means reach are needed, so the
    features are computed on each site's newest rows alone.
    """
    if corrected:
        rows = timeline.filter(F.col("day") < F.lit(before)) if before is not None else timeline
        rows = newest_rows(rows, SCORING_HISTORY_ROWS, keys)
        w = _by_day(keys)
        state = rows.select(
            *keys,
            "day",
            *[
                c.alias(f"{name}_lag{k + 1}")
                for name, src in SERIES.items()
                for k, c in enumerate([F.col(src), F.lag(src, 1).over(w), F.lag(src, 2).over(w)])
            ],
            *[full_mean(src, -(n - 1), 0, n, keys).alias(f"{name}_roll{n}") for name, src in SERIES.items() for n in ROLL_SIZES],
            F.log1p(F.col("production_kg")).alias("log_production"),
        )
    else:
        feats = feature_table(newest_rows(timeline, SCORING_HISTORY_ROWS, keys), corrected=False, keys=keys)
        state = feats.select(
            *keys,
            "day",
            *[
                F.col(c).alias(f"{name}_lag{k + 1}")
                for name, src in SERIES.items()
                for k, c in enumerate([src, f"{name}_lag1", f"{name}_lag2"])
            ],
            *[F.col(f"{name}_roll{n}") for name, _ in SERIES.items() for n in ROLL_SIZES],
            "log_production",
        )
    return latest_row(state, keys)


def next_day_features(
    plan: DataFrame, timeline: DataFrame, target: dt.date, corrected: bool = False, keys: list[str] = KEYS
) -> DataFrame:
    """The 20-feature scoring row of each planned site for ``target``.

    ``plan`` holds one row per site with its operating inputs.  L is the site's
    last timeline row, whatever its date; with ``corrected`` it is the last row
    before ``target``, trailing means include L and the planned hour gets the
    after-midnight shift.  A site without L gets NULL history features.
    """
    state = _scoring_state(timeline, corrected, target, keys)
    hour = adjusted_hour(F.col("weigh_hour")) if corrected else F.col("weigh_hour")
    inputs = plan.select(
        *keys,
        F.lit(target).alias("target_day"),
        "harvesters",
        "relay_pct",
        "rain_mm",
        "trips",
        hour.alias("weigh_hour_adj"),
        rain_flag(F.col("rain_mm")).alias("rain_flag"),
    )
    history = [c for c in FEATURES if c.endswith(("_lag1", "_lag2", "_lag3", "_roll3", "_roll7")) or c == "log_production"]
    tday = F.col("target_day")
    return inputs.join(state.drop("day"), on=keys, how="left").select(
        *keys,
        "target_day",
        "harvesters",
        "relay_pct",
        "rain_mm",
        "trips",
        "weigh_hour_adj",
        "rain_flag",
        *[c for c in history if c != "log_production"],
        *calendar_columns(tday),
        "log_production",
    )


def attach_latest(
    plan: DataFrame, timeline: DataFrame, corrected_timeline: DataFrame, target: dt.date, keys: list[str] = KEYS
) -> DataFrame:
    """Pair each planned site with its latest timeline day, and its latest corrected day before ``target``.

    The first is what the default scoring row uses whatever its date; the
    second is the as-of pairing the corrected mode uses.  ``days_back`` is the
    gap in days between the target and that earlier day.
    """
    last = timeline.groupBy(*keys).agg(F.max("day").alias("last_day"))
    before = (
        corrected_timeline.filter(F.col("day") < F.lit(target)).groupBy(*keys).agg(F.max("day").alias("last_day_before"))
    )
    return (
        plan.select(*keys, "target_day")
        .join(last, keys, "left")
        .join(before, keys, "left")
        .select(
            *keys,
            "target_day",
            "last_day",
            "last_day_before",
            F.datediff("target_day", "last_day_before").cast("int").alias("days_back"),
        )
    )
