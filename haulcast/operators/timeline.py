"""From raw log rows and form submissions to one timeline row per site and day.

The log is cleaned (idle days out, after-midnight hours moved past 24, rain
flagged), submissions are validated and reduced to the current entry per site
and day, and both are stacked with the log winning any clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.functions.dates import day_from_text, effective_day
from haulcast.functions.values import nan_to_null
from haulcast.schema import (
    AFTER_MIDNIGHT_CUTOFF,
    ENTRY_VALUE_COLUMNS,
    FORM_DEFAULTS,
    HOUR_MAX,
    KEYS,
    LOG_VALUE_COLUMNS,
    RELAY_MAX,
    TIMELINE_COLUMNS,
)

CURRENT_ENTRY_COLUMNS = ["site_id", "day", "seq", "first_seq"] + ENTRY_VALUE_COLUMNS


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def adjusted_hour(hour: Column, cutoff: float = AFTER_MIDNIGHT_CUTOFF) -> Column:
    """``hour + 24`` when ``0 < hour < cutoff`` (both strict), else ``hour``; NaN gives NULL."""
    h = nan_to_null(hour)
    return F.when((h > 0) & (h < F.lit(float(cutoff))), h + 24.0).otherwise(h)


def rain_flag(rain: Column) -> Column:
    """1 when it rained (rain above 0), else 0; a missing reading counts as dry."""
    return F.when(nan_to_null(rain) > 0, 1).otherwise(0).cast("int")


def idle_day(production: Column, harvesters: Column) -> Column:
    """True when production and head count are both exactly 0; a missing value is never idle."""
    return F.coalesce(production == 0, F.lit(False)) & F.coalesce(harvesters == 0, F.lit(False))


def drop_idle_days(log: DataFrame) -> DataFrame:
    """Remove rows with production and harvesters both 0; every other row, repeats included, stays."""
    return log.filter(~idle_day(F.col("production_kg"), F.col("harvesters")))


def adjust_weigh_hour(log: DataFrame, cutoff: float = AFTER_MIDNIGHT_CUTOFF) -> DataFrame:
    """Add ``weigh_hour_adj``: after-midnight weighings moved past 24 so they sort after the day."""
    return log.withColumn("weigh_hour_adj", adjusted_hour(F.col("weigh_hour"), cutoff))


def flag_rain(df: DataFrame) -> DataFrame:
    """Add ``rain_flag``: 1 on days with rain above 0."""
    return df.withColumn("rain_flag", rain_flag(F.col("rain_mm")))


def clean_daily_log(log: DataFrame, cutoff: float = AFTER_MIDNIGHT_CUTOFF) -> DataFrame:
    """The cleaned base: NaN read as NULL, idle days dropped, hour adjusted, rain flagged.

    Repeated rows are kept; deduplication happens when the timeline is built.
    """
    doubles = set(_double_columns(log))
    cleaned = log.select(*[nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c) for c in log.columns])
    return flag_rain(adjust_weigh_hour(drop_idle_days(cleaned), cutoff))


def parse_day(entries: DataFrame) -> DataFrame:
    """Each submission's typed day text turned into its operating day.

    No text means the day after submission (``defaulted``); text that is not a
    real yyyy-MM-dd date gives a NULL day and ``parsed`` false.
    """
    text = F.col("day")
    day = effective_day(text, F.col("submitted_at"))
    return entries.select(
        "seq",
        text.alias("day_text"),
        day.alias("day"),
        text.isNull().alias("defaulted"),
        (text.isNull() | day_from_text(text).isNotNull()).alias("parsed"),
    )


def _with_form_defaults(entries: DataFrame) -> DataFrame:
    filled = {}
    for c in ENTRY_VALUE_COLUMNS:
        col = nan_to_null(F.col(c)) if isinstance(entries.schema[c].dataType, T.DoubleType) else F.col(c)
        filled[c] = F.coalesce(col, F.lit(FORM_DEFAULTS[c]).cast(entries.schema[c].dataType))
    return entries.withColumns(filled)


def _dated(entries: DataFrame) -> DataFrame:
    """Submissions with ``day`` as the operating date, and whether its text was no date."""
    text = F.col("day")
    return entries.withColumns(
        {"_bad_day": text.isNotNull() & day_from_text(text).isNull(), "day": effective_day(text, F.col("submitted_at"))}
    )


def _checked(dated: DataFrame) -> DataFrame:
    filled = _with_form_defaults(dated)
    checks = [F.when(F.col("_bad_day"), F.lit("day"))]
    for c in ENTRY_VALUE_COLUMNS:
        broken = F.col(c) < 0
        if c == "relay_pct":
            broken = broken | (F.col(c) > RELAY_MAX)
        elif c == "weigh_hour":
            broken = broken | (F.col(c) > HOUR_MAX)
        checks.append(F.when(broken, F.lit(c)))
    return (
        filled.withColumn("violations", F.array_compact(F.array(*checks)))
        .withColumn("valid", F.size("violations") == 0)
        .drop("_bad_day")
    )


def check_submissions(entries: DataFrame) -> DataFrame:
    """Every submission row, copies included, with form defaults filled and its limit violations.

    ``violations`` lists 'day' for day text that is not a date, then each value
    below 0, relay share above 100 or hour above 24, in form order.  ``day``
    becomes the operating date.
    """
    return _checked(_dated(entries))


def validate_entries(entries: DataFrame) -> DataFrame:
    """One row per distinct submission (a redelivered seq counts once), checked against the form's limits.

    Copies go after days are parsed and before values are checked: all columns
    then have a fixed width, so Spark removes copies by hashing, without a sort.
    """
    given = ["seq", "site_id", "submitted_at", "day"] + ENTRY_VALUE_COLUMNS
    return _checked(_dated(entries.select(*given)).dropDuplicates(["seq"])).select(*given, "violations", "valid")


def quarantined(checked: DataFrame) -> DataFrame:
    """Submissions that break the form's limits, with their violations."""
    return checked.filter(~F.col("valid"))


def latest_values(seq: str = "seq") -> list:
    """Aggregates keeping each value column of the row with the largest ``seq``.

    One ``max_by`` per column keeps fixed-width buffers, so Spark uses a hash
    aggregate and combines rows on the map side before the shuffle.
    """
    return [F.max_by(c, seq).alias(c) for c in ENTRY_VALUE_COLUMNS]


def upsert_entries(checked: DataFrame) -> DataFrame:
    """The current entry per site and day: its latest valid submission, placed at its first.

    Takes the output of :func:`check_submissions`.  Copies of a submission and
    arrival order change nothing, because the reduction is a max and a min over
    ``seq``; Spark combines both before the shuffle, so a busy site's many
    submissions shrink to one row per day on each task.  Current entries, which
    bring a ``first_seq``, may be among the rows and keep their places.
    """
    first = "first_seq" if "first_seq" in checked.columns else "seq"
    return (
        checked.filter(F.col("valid"))
        .groupBy(*KEYS, "day")
        .agg(F.max("seq").alias("seq"), F.min(first).alias("first_seq"), *latest_values())
        .select(*CURRENT_ENTRY_COLUMNS)
    )


def newest_entries_first(current: DataFrame) -> DataFrame:
    """Number each site's current entries by first submission, newest first (position 1).

    A replaced entry keeps the place of its first submission.
    """
    w = Window.partitionBy(*KEYS).orderBy(F.col("first_seq").desc())
    return current.select(*KEYS, "day", "first_seq", "seq", F.row_number().over(w).cast("int").alias("position"))


def conform_entries(current: DataFrame, corrected: bool = False, cutoff: float = AFTER_MIDNIGHT_CUTOFF) -> DataFrame:
    """Current entries in the cleaned log's columns.

    The hour becomes ``weigh_hour_adj`` as typed (shifted past midnight only
    when ``corrected``), ``weigh_hour`` and ``kg_per_trip`` are NULL and rain is flagged.
    """
    hour = adjusted_hour(F.col("weigh_hour"), cutoff) if corrected else F.col("weigh_hour")
    return current.select(
        *KEYS,
        "day",
        "production_kg",
        "backlog_kg",
        "harvesters",
        "trips",
        "relay_pct",
        "rain_mm",
        F.lit(None).cast("double").alias("weigh_hour"),
        F.lit(None).cast("double").alias("kg_per_trip"),
        hour.alias("weigh_hour_adj"),
        rain_flag(F.col("rain_mm")).alias("rain_flag"),
    )


def stack_sources(clean_log: DataFrame, conformed: DataFrame) -> DataFrame:
    """All cleaned log rows (source_rank 0) and conformed entries (source_rank 1), matched by name."""
    return (
        clean_log.select(*TIMELINE_COLUMNS)
        .withColumn("source_rank", F.lit(0))
        .unionByName(conformed.select(*TIMELINE_COLUMNS).withColumn("source_rank", F.lit(1)), allowMissingColumns=True)
    )


def build_timeline(
    clean_log: DataFrame, current: DataFrame, corrected: bool = False, cutoff: float = AFTER_MIDNIGHT_CUTOFF
) -> DataFrame:
    """One row per site and day from the cleaned log and the current entries.

    The log wins a clash; among repeated log rows of a day the smallest row
    (values in log order, NULLs first) is kept, so the result does not depend
    on input order.  With ``corrected`` only entries with positive production
    take part and their hours get the after-midnight shift.

    The reduction is a min over a struct, which Spark combines on the map side
    before shuffling on (site, day): repeated rows of one site and day, however
    many, cost one row each per task.  Per-site windows applied afterwards
    shuffle the reduced rows, which are bounded by the days in a site's span.
    """
    if corrected:
        current = current.filter(F.col("production_kg") > 0)
    stacked = stack_sources(clean_log, conform_entries(current, corrected, cutoff))
    values = LOG_VALUE_COLUMNS + ["weigh_hour_adj", "rain_flag"]
    first = F.min(F.struct("source_rank", *values)).alias("_row")
    return (
        stacked.groupBy(*KEYS, "day")
        .agg(first)
        .select(
            *KEYS,
            "day",
            *[F.col(f"_row.{c}").alias(c) for c in values],
            F.when(F.col("_row.source_rank") == 0, "log").otherwise("entry").alias("source"),
        )
    )


def sequence_days(timeline: DataFrame) -> DataFrame:
    """``row_index``: the number of the site's earlier timeline days, from 0."""
    w = Window.partitionBy(*KEYS).orderBy("day")
    return timeline.select(*KEYS, "day", (F.row_number().over(w) - 1).cast("long").alias("row_index"))
