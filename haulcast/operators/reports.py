"""The recent-period slice of each site's timeline and its KPIs.

The period is the last 30 days before ``as_of`` (later days included) or,
for a site with no such day, its last 30 timeline rows.  The choice is made
per site with window functions over the site's rows, so no site's period
depends on another's and no join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.dates import date_label, first_recent_day
from haulcast.functions.status import backlog_status
from haulcast.functions.values import to_tonnes
from haulcast.schema import CRITICAL_KG, KEYS, RECENT_DAYS, RECENT_ROWS, WARN_KG

PERIOD_COLUMNS = [*KEYS, "day", "production_kg", "backlog_kg"]


def trailing_days(timeline: DataFrame, as_of: dt.datetime, days: int = RECENT_DAYS) -> DataFrame:
    """Rows whose day, at 00:00, is at or after ``as_of - days``; later days stay, no fallback.

    A plain date bound, so it reaches the scan when the timeline is stored.
    """
    return timeline.filter(F.col("day") >= F.lit(first_recent_day(as_of, days)))


def last_rows(timeline: DataFrame, n: int = RECENT_ROWS, keys: list[str] = KEYS) -> DataFrame:
    """Each site's ``n`` rows with the latest days (all of them when it has fewer).

    A rank filter, which Spark turns into a per-task top-k before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    return timeline.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def in_recent_period(
    as_of: dt.datetime, days: int = RECENT_DAYS, n: int = RECENT_ROWS, keys: list[str] = KEYS
) -> Column:
    """True for rows of the site's recent period: the trailing days if any, else its last ``n`` rows."""
    first = F.lit(first_recent_day(as_of, days))
    w = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    newest = F.max("day").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (F.col("day") >= first) | ((newest < first) & (F.row_number().over(w) <= n))


def recent_period(
    timeline: DataFrame, as_of: dt.datetime, days: int = RECENT_DAYS, n: int = RECENT_ROWS, keys: list[str] = KEYS
) -> DataFrame:
    """Per site, the recent period's rows (see :func:`in_recent_period`)."""
    return timeline.withColumn("_in", in_recent_period(as_of, days, n, keys)).filter("_in").drop("_in")


def productive_days(period: DataFrame) -> DataFrame:
    """Period rows with positive production; the period is cut first, so there is no fallback here."""
    return period.filter(F.col("production_kg") > 0)


def _productive() -> Column:
    return F.coalesce(F.col("production_kg") > 0, F.lit(False))


def summary_columns() -> dict[str, Column]:
    """Conditional aggregates over a site's period rows: a site without productive days keeps its row."""
    productive = _productive()
    n = F.count_if(productive)
    zero = F.count_if(productive & (F.col("backlog_kg") == 0))
    return {
        "productive_days": n,
        "mean_production_kg": F.coalesce(F.avg(F.when(productive, F.col("production_kg"))), F.lit(0.0)),
        "total_production_kg": F.coalesce(F.sum(F.when(productive, F.col("production_kg"))), F.lit(0.0)),
        "zero_backlog_days": zero,
        "zero_backlog_pct": F.when(n > 0, zero / n * 100.0).otherwise(F.lit(0.0)),
        "mean_backlog_kg": F.avg(F.when(productive, F.col("backlog_kg"))),
    }


SUMMARY_COLUMNS = [
    "productive_days",
    "mean_production_kg",
    "total_production_kg",
    "zero_backlog_days",
    "zero_backlog_pct",
    "mean_backlog_kg",
]


def period_summary(period: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """One row per site: productive days, mean and total production, zero-backlog days and share, mean backlog."""
    aggs = summary_columns()
    return period.groupBy(*keys).agg(*[aggs[c].alias(c) for c in SUMMARY_COLUMNS])


def mean_production(period: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return period.groupBy(*keys).agg(summary_columns()["mean_production_kg"].alias("mean_production_kg"))


def zero_backlog_days(period: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    aggs = summary_columns()
    return period.groupBy(*keys).agg(
        aggs["zero_backlog_days"].alias("zero_backlog_days"), aggs["zero_backlog_pct"].alias("zero_backlog_pct")
    )


def mean_backlog(period: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return period.groupBy(*keys).agg(summary_columns()["mean_backlog_kg"].alias("mean_backlog_kg"))


def total_production(period: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return period.groupBy(*keys).agg(summary_columns()["total_production_kg"].alias("total_production_kg"))


def has_backlog_data(period: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Whether the site's period holds any backlog reading (0 counts, NULL does not)."""
    return period.groupBy(*keys).agg((F.count("backlog_kg") > 0).alias("has_backlog"))


def backlog_tracker(
    period: DataFrame, warn: float = WARN_KG, critical: float = CRITICAL_KG, keys: list[str] = KEYS
) -> DataFrame:
    """Chart series per period row: production and backlog in tonnes with 0, warning and critical lines."""
    site = Window.partitionBy(*keys)
    has = F.count("backlog_kg").over(site) > 0
    return period.select(
        *keys,
        "day",
        to_tonnes("production_kg").alias("production_t"),
        F.when(has, to_tonnes("backlog_kg")).alias("backlog_t"),
        has.alias("has_backlog"),
        F.lit(0.0).alias("zero_line_t"),
        F.lit(warn / 1000.0).alias("warn_line_t"),
        F.lit(critical / 1000.0).alias("critical_line_t"),
    )


def timeline_in_tonnes(
    timeline: DataFrame, as_of: dt.datetime, days: int = RECENT_DAYS, n: int = RECENT_ROWS, keys: list[str] = KEYS
) -> DataFrame:
    """Every timeline day in tonnes, with the site's recent productive total in thousands of tonnes.

    The total is a window sum over the site's rows, so the site's partition is
    read once and nothing is joined back.
    """
    flagged = timeline.withColumn("_in", in_recent_period(as_of, days, n, keys))
    productive_in_period = F.col("_in") & _productive()
    total = F.coalesce(F.sum(F.when(productive_in_period, F.col("production_kg"))).over(Window.partitionBy(*keys)), F.lit(0.0))
    return flagged.select(
        *keys,
        "day",
        to_tonnes("production_kg").alias("production_t"),
        to_tonnes("backlog_kg").alias("backlog_t"),
        to_tonnes(total, 1_000_000.0).alias("total_kt"),
    )


def header_label(name: str) -> str:
    """A column name as a report header: '_' read as a space, each word capitalised."""
    return name.replace("_", " ").title()


ENTRY_REPORT_COLUMNS = ["site_id", "position", "day", "rain_mm", "harvesters", "trips", "relay_pct", "weigh_hour", "production_kg", "backlog_kg"]


def entry_report(current: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The current entries as a report table: newest first per site, days as '05 Mar 2026', readable headers.

    ``position`` 1 is the entry first submitted most recently; a replaced entry keeps its place.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("first_seq").desc())
    shaped = current.select(
        *keys,
        F.row_number().over(w).cast("int").alias("position"),
        date_label(F.col("day"), "day").alias("day"),
        "rain_mm",
        "harvesters",
        "trips",
        "relay_pct",
        "weigh_hour",
        "production_kg",
        "backlog_kg",
    )
    return shaped.select(*[F.col(c).alias(header_label(c)) for c in ENTRY_REPORT_COLUMNS])


def _recorded() -> Column:
    """Whether a row tells what happened; an entry without production is only a plan."""
    return (F.col("source") == "log") | F.coalesce(F.col("production_kg") > 0, F.lit(False))


def weekly_backlog_trend(timeline: DataFrame, warn: float = WARN_KG, critical: float = CRITICAL_KG, keys: list[str] = KEYS) -> DataFrame:
    """Per site and ISO week: production, productive days, days with nothing left unhauled, and days at each alert level.

    Alert levels are those of the day-end status, so every recorded day with a backlog reading has
    one; a day without a reading counts in ``days`` only.  A rising count of
    attention and critical days flags a site whose fleet falls behind.
    """
    b = F.col("backlog_kg")
    level = backlog_status(b, warn, critical)["level"]
    productive = _productive()
    return (
        timeline.groupBy(*keys, F.expr("extract(YEAROFWEEK FROM day)").cast("int").alias("iso_year"), F.weekofyear("day").cast("int").alias("iso_week"))
        .agg(
            F.min("day").alias("first_day"),
            F.count_if(_recorded()).alias("days"),
            F.count_if(productive).alias("productive_days"),
            F.coalesce(F.sum(F.when(productive, F.col("production_kg"))), F.lit(0.0)).alias("production_kg"),
            F.count_if(_recorded() & (level == "zero")).alias("zero_backlog_days"),
            *(F.count_if(_recorded() & (level == name)).alias(f"{name}_days") for name in ("safe", "attention", "critical")),
            F.max(b).alias("max_backlog_kg"),
        )
    )


def site_ranking(timeline: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Sites ranked within each week, those that most often left fruit unhauled first.

    Only productive days count, and a week without any leaves a site out.  A missing backlog is not
    zero.  Weeks begin on Monday; sites with equal shares of zero-backlog days share a rank, and the
    next rank skips.
    """
    weekly = productive_days(timeline).groupBy(F.trunc("day", "week").alias("week_start"), *keys).agg(
        F.count("*").alias("productive_days"), F.count_if(F.col("backlog_kg") == 0).alias("zero_backlog_days")
    )
    share = F.col("zero_backlog_days") / F.col("productive_days") * 100.0
    lowest_first = Window.partitionBy("week_start").orderBy("zero_backlog_pct")
    return weekly.withColumn("zero_backlog_pct", share).withColumn("visit_rank", F.rank().over(lowest_first).cast("long"))


# Upper bounds, in mm, of the light and heavy rain bands; more is a storm.
RAIN_BANDS_MM = (10.0, 30.0)


def rain_band(rain: Column, bands: tuple[float, float] = RAIN_BANDS_MM) -> Column:
    """'dry' (no rain above 0, or no reading), 'light', 'heavy' or 'storm' by the band bounds."""
    light, heavy = bands
    return (
        F.when(F.coalesce(rain > 0, F.lit(False)) == F.lit(False), "dry")
        .when(rain <= F.lit(float(light)), "light")
        .when(rain <= F.lit(float(heavy)), "heavy")
        .otherwise("storm")
    )


def rain_impact(timeline: DataFrame, bands: tuple[float, float] = RAIN_BANDS_MM, keys: list[str] = KEYS) -> DataFrame:
    """Per site and rain band: days, productive days, mean production and mean unhauled fruit on productive days.

    Comparing a site's bands shows how much a wet day costs in harvest and haulage.
    """
    productive = _productive()
    return timeline.groupBy(*keys, rain_band(F.col("rain_mm"), bands).alias("rain_band")).agg(
        F.count_if(_recorded()).alias("days"),
        F.count_if(productive).alias("productive_days"),
        F.avg(F.when(productive, F.col("production_kg"))).alias("mean_production_kg"),
        F.avg(F.when(productive, F.col("backlog_kg"))).alias("mean_backlog_kg"),
    )
