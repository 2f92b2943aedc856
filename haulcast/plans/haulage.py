"""Next-day operating plans and the haulage fleet check.

Per-site defaults come from the cleaned log's medians, a submitted plan
overrides them value by value, and a production figure (a forecast, or a
recorded day in hindsight) becomes trips needed, trip gap, expected unhauled
fruit and an alert level at the site's typical load per trip.

Per-site tables here are joined on ``site_id`` without a broadcast hint:
their size grows with the number of sites, so adaptive execution picks a
broadcast only when the measured size is small enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.status import backlog_status
from haulcast.operators.timeline import adjusted_hour, rain_flag
from haulcast.schema import CRITICAL_KG, KEYS, WARN_KG

PLAN_COLUMNS = ["rain_mm", "harvesters", "trips", "relay_pct", "weigh_hour"]


def default_plan(clean_log: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per site: median harvesters and trips (truncated), median relay share and adjusted hour, no rain.

    Medians are exact over the cleaned rows, repeats included, and NULL without values.
    """
    return clean_log.groupBy(*keys).agg(
        F.lit(0.0).alias("rain_mm"),
        F.median("harvesters").cast("long").alias("harvesters"),
        F.median("trips").cast("long").alias("trips"),
        F.median("relay_pct").alias("relay_pct"),
        F.median("weigh_hour_adj").alias("weigh_hour"),
    )


def trip_capacity(clean_log: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per site, the typical load per trip: exact median of the positive ``kg_per_trip`` values."""
    load = F.col("kg_per_trip")
    return clean_log.groupBy(*keys).agg(F.median(F.when(load > 0, load)).alias("capacity_kg"))


def latest_plans(plans: DataFrame, target: dt.date, keys: list[str] = KEYS) -> DataFrame:
    """Each site's plan for ``target``: the one submitted last, ties to the larger plan id.

    The day filter reaches the scan; copies of a plan change nothing.
    """
    latest = F.max(F.struct("planned_at", "plan_id", *PLAN_COLUMNS)).alias("_p")
    return (
        plans.filter(F.col("target_day") == F.lit(target))
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, *[F.col(f"_p.{c}").alias(c) for c in PLAN_COLUMNS])
    )


def resolve_plan(
    sites: DataFrame, defaults: DataFrame, plans: DataFrame, target: dt.date, keys: list[str] = KEYS
) -> DataFrame:
    """One row per site of ``sites``: its latest plan for ``target``, gaps filled from ``defaults``."""
    submitted = latest_plans(plans, target, keys).withColumn("_from_plan", F.lit(True))
    joined = sites.select(*keys).join(defaults, keys, "left").join(
        submitted.select(*keys, *[F.col(c).alias(f"_plan_{c}") for c in PLAN_COLUMNS], "_from_plan"), keys, "left"
    )
    return joined.select(
        *keys,
        F.lit(target).alias("target_day"),
        *[F.coalesce(F.col(f"_plan_{c}"), F.col(c)).alias(c) for c in PLAN_COLUMNS],
        F.coalesce(F.col("_from_plan"), F.lit(False)).alias("from_plan"),
    )


def needed_trips(amount: Column, capacity: Column) -> Column:
    """The fewest trips that haul ``amount`` kg; 0 without a positive capacity, NULL without an amount.

    A quotient may be rounded to the wrong side of a whole number, so the loads are compared too.
    """
    n = F.ceil(amount / capacity)
    fewest = F.when((n - 1) * capacity >= amount, n - 1).when(n * capacity < amount, n + 1).otherwise(n)
    return (
        F.when(amount.isNull(), F.lit(None).cast("long"))
        .when(capacity > 0, fewest.cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )


def unhauled(amount: Column, needed: Column, trips: Column, capacity: Column) -> Column:
    """Whole truckloads short times the load, never below 0; 0 without a positive capacity.

    NULL when the amount or the trips are missing (``greatest`` alone would turn NULL into 0).
    """
    return (
        F.when(amount.isNull() | trips.isNull(), F.lit(None).cast("double"))
        .when(capacity > 0, F.greatest(F.lit(0.0), ((needed - trips) * capacity).cast("double")))
        .otherwise(F.lit(0.0))
    )


def fleet_check(timeline: DataFrame, capacity: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Every timeline day with its site's capacity, trips needed, trip gap, enough and expected backlog."""
    prod, trips, cap = F.col("production_kg"), F.col("trips"), F.col("capacity_kg")
    needed = needed_trips(prod, cap)
    gap = trips - F.col("trips_needed")
    return (
        timeline.join(capacity, keys, "left")
        .withColumn("trips_needed", needed)
        .withColumn("trip_gap", gap)
        .withColumn("enough", F.col("trip_gap") >= 0)
        .withColumn("expected_backlog_kg", unhauled(prod, F.col("trips_needed"), trips, cap))
    )


def haulage_plan(
    forecasts: DataFrame,
    capacity: DataFrame,
    resolved: DataFrame,
    warn: float = WARN_KG,
    critical: float = CRITICAL_KG,
    keys: list[str] = KEYS,
) -> DataFrame:
    """Per site: forecast, capacity, trips planned and needed, gap, expected backlog and alert.

    ``forecasts`` has ``forecast_kg`` per site, ``resolved`` the plan's trips.
    Every figure computed from a NULL forecast or NULL planned trips is NULL.
    """
    fc, cap, planned = F.col("forecast_kg"), F.col("capacity_kg"), F.col("trips_planned")
    needed = needed_trips(fc, cap)
    status = backlog_status("expected_backlog_kg", warn, critical)
    return (
        resolved.select(*keys, "target_day", F.col("trips").alias("trips_planned"))
        .join(forecasts.select(*keys, "forecast_kg"), keys, "left")
        .join(capacity, keys, "left")
        .withColumn("trips_needed", needed)
        .withColumn("trip_gap", planned - F.col("trips_needed"))
        .withColumn("expected_backlog_kg", unhauled(fc, F.col("trips_needed"), planned, cap))
        .select(
            *keys,
            "target_day",
            "forecast_kg",
            "capacity_kg",
            "trips_planned",
            "trips_needed",
            "trip_gap",
            "expected_backlog_kg",
            status["level"].alias("level"),
            status["color"].alias("color"),
        )
    )


def plans_by_day(plans: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Each site's final plan for every planned day: the one submitted last, ties to the larger plan id."""
    latest = F.max(F.struct("planned_at", "plan_id", *PLAN_COLUMNS)).alias("_p")
    return (
        plans.groupBy(*keys, F.col("target_day").alias("day"))
        .agg(latest)
        .select(*keys, "day", *[F.col(f"_p.{c}").alias(c) for c in PLAN_COLUMNS])
    )


def with_planned_inputs(features: DataFrame, day_plans: DataFrame, defaults: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Feature rows whose operating inputs are the day's plan, or ``defaults`` where that has none, not what was recorded."""
    planned = day_plans.select(*keys, "day", *(F.col(c).alias(f"_plan_{c}") for c in PLAN_COLUMNS))
    usual = defaults.select(*keys, *(F.col(c).alias(f"_usual_{c}") for c in PLAN_COLUMNS))
    inputs = {c: F.coalesce(f"_plan_{c}", f"_usual_{c}") for c in PLAN_COLUMNS}
    inputs["weigh_hour_adj"] = adjusted_hour(inputs.pop("weigh_hour"))
    inputs["rain_flag"] = rain_flag(inputs["rain_mm"])
    joined = features.join(planned, [*keys, "day"], "left").join(usual, keys, "left")
    return joined.select(*(inputs[c].alias(c) if c in inputs else c for c in features.columns))


def recorded() -> Column:
    """Whether a timeline row tells what happened: any log row, and entries with production above 0."""
    return (F.col("source") == "log") | F.coalesce(F.col("production_kg") > 0, F.lit(False))


def weekly_fleet_check(fleet: DataFrame, day_plans: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per site and ISO week of recorded production: trips run, planned and needed, and days planned short.

    ``fleet`` is :func:`fleet_check`'s output and ``day_plans`` :func:`plans_by_day`'s.
    A day counts when its log or entry records production above 0 or it is in the log;
    an entry without production is only a plan.  ``short_days`` are days whose
    final plan had fewer trips than the production turned out to need, the
    figure a haulage contract has to cover.
    """
    planned = F.col("planned_trips")
    needed = F.col("trips_needed")
    return (
        fleet.filter(F.col("production_kg").isNotNull() & recorded())
        .join(day_plans.select(*keys, "day", F.col("trips").alias("planned_trips")), [*keys, "day"], "left")
        .groupBy(*keys, F.expr("extract(YEAROFWEEK FROM day)").cast("int").alias("iso_year"), F.weekofyear("day").cast("int").alias("iso_week"))
        .agg(
            F.count("*").alias("days"),
            F.count(planned).alias("planned_days"),
            F.sum("trips").alias("trips_run"),
            F.sum(planned).alias("trips_planned"),
            F.sum(needed).alias("trips_needed"),
            F.count_if(planned < needed).alias("short_days"),
        )
    )


def plan_accuracy(timeline: DataFrame, day_plans: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per site, how final next-day plans compared with what the log then recorded.

    Only days recorded in the log count (entries are themselves plans).
    ``harvesters_mae`` and ``trips_mae`` are mean absolute differences over
    days where both values exist; ``trips_met_pct`` is the share of days with
    both trip counts whose plan had at least the trips actually run.
    """
    both_h = F.col("plan_harvesters").isNotNull() & F.col("harvesters").isNotNull()
    both_t = F.col("plan_trips").isNotNull() & F.col("trips").isNotNull()
    n_t = F.count_if(both_t)
    return (
        timeline.filter(F.col("source") == "log")
        .join(
            day_plans.select(*keys, "day", F.col("harvesters").alias("plan_harvesters"), F.col("trips").alias("plan_trips")),
            [*keys, "day"],
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("planned_days"),
            F.avg(F.when(both_h, F.abs(F.col("plan_harvesters") - F.col("harvesters")))).alias("harvesters_mae"),
            F.avg(F.when(both_t, F.abs(F.col("plan_trips") - F.col("trips")))).alias("trips_mae"),
            F.when(n_t > 0, F.count_if(both_t & (F.col("plan_trips") >= F.col("trips"))) / n_t * 100.0).alias("trips_met_pct"),
        )
    )
