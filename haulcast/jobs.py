"""Runnable jobs over a folder of stored tables.

Each job takes a session and the folder holding ``daily_log``, ``entries``,
``plans`` and ``model_runs`` as Parquet, and returns its result as a
DataFrame.  Jobs that keep a table (the current entries, the quarantine, the
plan, the summary) write it under the session's shared checkpoint folder and
return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.dates import date_label, first_recent_day, target_day
from haulcast.functions.status import backlog_status
from haulcast.functions.values import number_label, to_tonnes
from haulcast.operators import audit
from haulcast.operators import features as feat
from haulcast.operators import forecaster as fc
from haulcast.operators import models as ml
from haulcast.operators import runs
from haulcast.operators import reports as rep
from haulcast.operators import timeline as tl
from haulcast.plans import haulage as hp
from haulcast.schema import DEFAULT_AS_OF, KEYS
from haulcast.session import ensure_checkpoint_dir, is_dir, work_dir
from haulcast.sources.bundle import Bundle, bundle_for, load_bundle
from haulcast.sources.entry_files import read_entries_snapshot, read_entry_files, write_entries
from haulcast.streaming.entries import BatchOutcome, EntryStore, stream_entries
from haulcast.sources.tables import read_daily_log, read_entry_submissions, read_model_runs, read_plans, table_path


# --------------------------------------------------------------------------- inputs


def daily_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_daily_log(spark, table_path(folder, "daily_log"))


def submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_entry_submissions(spark, table_path(folder, "entries"))


def plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_plans(spark, table_path(folder, "plans"))


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_model_runs(spark, table_path(folder, "model_runs"))


def clean_log(spark: SparkSession, folder: str) -> DataFrame:
    return tl.clean_daily_log(daily_log(spark, folder))


def current_entries(spark: SparkSession, folder: str) -> DataFrame:
    return tl.upsert_entries(tl.check_submissions(submissions(spark, folder)))


def timeline(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    return tl.build_timeline(clean_log(spark, folder), current_entries(spark, folder), corrected=corrected)


def sites(spark: SparkSession, folder: str) -> DataFrame:
    """Every site of the daily log, idle-only sites included."""
    return daily_log(spark, folder).select(*KEYS).distinct()


def _write(df: DataFrame, spark: SparkSession, name: str, out: str | None) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    path = out or work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- cleaning


def drop_idle_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return tl.drop_idle_days(daily_log(spark, folder)).select(
        "site_id", "day", "production_kg", "backlog_kg", "harvesters", "trips", "relay_pct", "rain_mm", "weigh_hour", "kg_per_trip"
    )


def adjust_weigh_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return tl.adjust_weigh_hour(daily_log(spark, folder)).select("site_id", "day", "weigh_hour", "weigh_hour_adj")


def flag_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    return tl.flag_rain(daily_log(spark, folder)).select("site_id", "day", "rain_mm", "rain_flag")


def clean_daily_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_log(spark, folder)


# --------------------------------------------------------------------------- entries


def parse_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return tl.parse_day(submissions(spark, folder).dropDuplicates(["seq"]))


def validate_entries_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All distinct submissions checked, written once with the invalid ones in their own ``valid=false`` folder.

    That folder is the quarantine table; the job returns the whole checked table.
    """
    path = out or work_dir(spark, "checked_entries")
    checked = tl.validate_entries(submissions(spark, folder))
    checked.write.partitionBy("valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def quarantine_path(checked_path: str) -> str:
    """Folder of the quarantined submissions inside a table written by :func:`validate_entries_job`."""
    return f"{checked_path.rstrip('/')}/valid=false"


def upsert_entries_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current entry table, written and read back."""
    return _write(current_entries(spark, folder), spark, "current_entries", out)


def newest_entries_first_job(spark: SparkSession, folder: str) -> DataFrame:
    return tl.newest_entries_first(current_entries(spark, folder))


def conform_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return tl.conform_entries(current_entries(spark, folder))


def stack_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return tl.stack_sources(clean_log(spark, folder), tl.conform_entries(current_entries(spark, folder)))


def build_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeline(spark, folder)


def build_timeline_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeline(spark, folder, corrected=True)


def sequence_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return tl.sequence_days(timeline(spark, folder))


def date_label_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    day = F.col("day")
    return current_entries(spark, folder).select(
        *KEYS,
        "day",
        date_label(day, "day").alias("day_label"),
        date_label(day, "long").alias("long_label"),
        date_label(F.lit(target_day(as_of)), "long").alias("target_label"),
    )


def audit_daily_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, repeats, contradictions and implausible values of the daily log, to be corrected at the sites."""
    return audit.audit_daily_log(daily_log(spark, folder))


def reconcile_actuals_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Entered actuals against the daily log: days on which they disagree or that nobody has filled in yet."""
    return audit.reconcile_actuals(current_entries(spark, folder), daily_log(spark, folder), as_of)


# --------------------------------------------------------------------------- features


def feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.feature_table(timeline(spark, folder))


def feature_table_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.feature_table(timeline(spark, folder, corrected=True), corrected=True)


def add_lags_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.add_lags(timeline(spark, folder))


def add_trailing_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.add_trailing_means(timeline(spark, folder))


def add_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.add_calendar(timeline(spark, folder))


def add_log_production_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.add_log_production(timeline(spark, folder))


def latest_row_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.latest_row(timeline(spark, folder).select(*KEYS, "day", "production_kg", "backlog_kg", "source"))


def training_rows_job(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    return feat.training_rows(feat.feature_table(timeline(spark, folder, corrected), corrected))


def training_readiness_job(spark: SparkSession, folder: str, min_rows: int = 20) -> DataFrame:
    """Per site, its timeline rows, how many of them are complete, and whether these suffice for training."""
    features = feat.feature_table(timeline(spark, folder))
    counts = features.groupBy(*KEYS).agg(F.count("*").alias("timeline_rows"), F.count_if(feat.complete()).alias("complete_rows"))
    return counts.withColumn("ready", F.col("complete_rows") >= min_rows)


# --------------------------------------------------------------------------- plans


def default_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return hp.default_plan(clean_log(spark, folder))


def trip_capacity_job(spark: SparkSession, folder: str) -> DataFrame:
    return hp.trip_capacity(clean_log(spark, folder))


def resolved_plan(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return hp.resolve_plan(
        sites(spark, folder), hp.default_plan(clean_log(spark, folder)), plans(spark, folder), target_day(as_of)
    )


def resolve_plan_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return resolved_plan(spark, folder, as_of)


def attach_latest_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return feat.attach_latest(
        resolved_plan(spark, folder, as_of), timeline(spark, folder), timeline(spark, folder, corrected=True), target_day(as_of)
    )


def next_day_features_job(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, corrected: bool = False
) -> DataFrame:
    return feat.next_day_features(
        resolved_plan(spark, folder, as_of), timeline(spark, folder, corrected), target_day(as_of), corrected
    )


def next_day_features_corrected_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return next_day_features_job(spark, folder, as_of, corrected=True)


def _fleet(spark: SparkSession, folder: str) -> DataFrame:
    return hp.fleet_check(timeline(spark, folder), hp.trip_capacity(clean_log(spark, folder)))


def trips_needed_job(spark: SparkSession, folder: str) -> DataFrame:
    return _fleet(spark, folder).select(*KEYS, "day", "production_kg", "capacity_kg", "trips_needed")


def trip_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    return _fleet(spark, folder).select(*KEYS, "day", "trips", "trips_needed", "trip_gap", "enough")


def expected_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    return _fleet(spark, folder).select(*KEYS, "day", "trips_needed", "expected_backlog_kg")


def weekly_fleet_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and ISO week, trips run, planned and needed, and the days planned short."""
    return hp.weekly_fleet_check(_fleet(spark, folder), hp.plans_by_day(plans(spark, folder)))


def plan_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, how final next-day plans compared with the harvesters and trips the log recorded."""
    return hp.plan_accuracy(timeline(spark, folder), hp.plans_by_day(plans(spark, folder)))


def backlog_status_job(spark: SparkSession, folder: str) -> DataFrame:
    status = backlog_status("backlog_kg")
    return timeline(spark, folder).select(
        *KEYS, "day", "backlog_kg", status["level"].alias("level"), status["color"].alias("color"), status["message"].alias("message")
    )


# --------------------------------------------------------------------------- reports


def _period(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    return rep.recent_period(timeline(spark, folder), as_of)


def trailing_days_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.trailing_days(timeline(spark, folder), as_of).select(*rep.PERIOD_COLUMNS)


def last_rows_job(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return rep.last_rows(timeline(spark, folder), n).select(*rep.PERIOD_COLUMNS)


def recent_period_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _period(spark, folder, as_of).select(*rep.PERIOD_COLUMNS)


def productive_days_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.productive_days(_period(spark, folder, as_of)).select(*rep.PERIOD_COLUMNS)


def period_summary_job(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """The 30-day KPI table, written and read back."""
    return _write(rep.period_summary(_period(spark, folder, as_of)), spark, "period_summary", out)


def mean_production_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.mean_production(_period(spark, folder, as_of))


def zero_backlog_days_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.zero_backlog_days(_period(spark, folder, as_of))


def mean_backlog_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.mean_backlog(_period(spark, folder, as_of))


def total_production_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.total_production(_period(spark, folder, as_of))


def has_backlog_data_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.has_backlog_data(_period(spark, folder, as_of))


def backlog_tracker_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.backlog_tracker(_period(spark, folder, as_of))


def to_tonnes_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rep.timeline_in_tonnes(timeline(spark, folder), as_of)


def weekly_backlog_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and ISO week, production and how many days ended at each backlog level."""
    return rep.weekly_backlog_trend(timeline(spark, folder))


def site_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, the sites that most often left fruit unhauled first, so that field managers visit them."""
    return rep.site_ranking(timeline(spark, folder))


def rain_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and rain band, days, mean production and mean unhauled fruit on productive days."""
    return rep.rain_impact(timeline(spark, folder))


def entry_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current entries as a readable report, newest first per site."""
    return rep.entry_report(current_entries(spark, folder))


def number_label_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    summary = rep.period_summary(_period(spark, folder, as_of))
    capacity = hp.trip_capacity(clean_log(spark, folder))
    return summary.join(capacity, KEYS, "left").select(
        *KEYS,
        number_label(to_tonnes("mean_production_kg"), 1).alias("mean_production_label"),
        F.concat(number_label("zero_backlog_pct", 0), F.lit("%")).alias("zero_pct_label"),
        number_label(to_tonnes("mean_backlog_kg"), 1).alias("mean_backlog_label"),
        number_label(to_tonnes("total_production_kg", 1_000_000.0), 2).alias("total_label"),
        number_label("capacity_kg", 0, grouped=True).alias("capacity_label"),
    )


# --------------------------------------------------------------------------- retrain registry


def pick_best_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.pick_best(model_runs(spark, folder))


def model_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.model_leaderboard(model_runs(spark, folder))


# --------------------------------------------------------------------------- models


def standardize_job(spark: SparkSession, folder: str) -> DataFrame:
    return ml.standardize(training_rows_job(spark, folder))


def time_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    return ml.time_folds(training_rows_job(spark, folder))


def r2_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, R-squared of the seven-row trailing mean as a naive forecast of production."""
    rows = training_rows_job(spark, folder)
    return ml.r2_by_group(rows, KEYS, prediction="production_roll7").select(*KEYS, "n", "r2")


def fit_ridge_job(spark: SparkSession, folder: str, settings: ml.ModelSettings = ml.DEFAULT_SETTINGS) -> DataFrame:
    """Ridge coefficients on the z-score scale and the intercept, fitted on all pooled training rows."""
    rows = training_rows_job(spark, folder).persist()
    terms = ml.ridge_terms(ml.fit("ridge", rows, settings), rows, settings.features)
    rows.unpersist()
    return spark.createDataFrame(terms, "term string, coefficient double")


def _in_sample(spark: SparkSession, folder: str, name: str, settings: ml.ModelSettings) -> DataFrame:
    ensure_checkpoint_dir(spark)
    rows = ml.prepared(training_rows_job(spark, folder), settings).checkpoint()
    model = ml.fit(name, rows, settings)
    return ml.predict(model, rows).select(*KEYS, "day", "prediction")


def fit_forest_job(spark: SparkSession, folder: str, settings: ml.ModelSettings = ml.DEFAULT_SETTINGS) -> DataFrame:
    """In-sample predictions of the random forest fitted on all pooled training rows."""
    return _in_sample(spark, folder, "forest", settings)


def fit_boosted_job(spark: SparkSession, folder: str, settings: ml.ModelSettings = ml.DEFAULT_SETTINGS) -> DataFrame:
    """In-sample predictions of the boosted trees fitted on all pooled training rows."""
    return _in_sample(spark, folder, "boosted", settings)


def bundle_home(spark: SparkSession, folder: str, corrected: bool) -> str:
    """Where bundles trained on ``folder`` are kept, so that later applications find them."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/haulcast/forecasters/{name}/{'corrected' if corrected else 'default'}"


def retrain_forecaster_job(
    spark: SparkSession,
    folder: str,
    corrected: bool = False,
    bundle_root: str | None = None,
    settings: ml.ModelSettings = ml.DEFAULT_SETTINGS,
    parallelism: int = 8,
) -> DataFrame:
    """Retrain on the folder's tables and save a bundle under ``bundle_root`` (by default :func:`bundle_home`)."""
    root = bundle_root or bundle_home(spark, folder, corrected)
    rows = training_rows_job(spark, folder, corrected)
    return fc.retrain(spark, rows, root, corrected, settings, parallelism=parallelism).result


def cross_validate_job(
    spark: SparkSession, folder: str, settings: ml.ModelSettings = ml.DEFAULT_SETTINGS, parallelism: int = 8
) -> DataFrame:
    """Every family's R-squared on each time-ordered fold, and its mean."""
    scores = ml.cross_validate(training_rows_job(spark, folder), settings=settings, parallelism=parallelism)
    return ml.cross_validation_table(spark, scores)


def saved_bundle(spark: SparkSession, folder: str, corrected: bool, bundle_root: str | None = None) -> Bundle | None:
    """The newest bundle under ``bundle_root``, or the folder's own, which is trained if there is none yet."""
    bundle = load_bundle(spark, bundle_root or bundle_home(spark, folder, corrected), corrected)
    if bundle is None and bundle_root is None:
        retrain_forecaster_job(spark, folder, corrected)
        bundle = load_bundle(spark, bundle_home(spark, folder, corrected), corrected)
    return bundle


def forecast_next_day_job(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    corrected: bool = False,
    bundle_root: str | None = None,
) -> DataFrame:
    """Per site, the saved winner's forecast for the day after ``as_of``.

    Loads the newest bundle under ``bundle_root``; without one, forecasts are NULL.
    By default it takes the folder's own bundle and trains that first if there is none yet.
    """
    return fc.forecast(saved_bundle(spark, folder, corrected, bundle_root), next_day_features_job(spark, folder, as_of, corrected), corrected)


def _haulage(
    spark: SparkSession, folder: str, as_of: dt.datetime, corrected: bool, bundle_root: str | None, out: str | None
) -> DataFrame:
    forecasts = forecast_next_day_job(spark, folder, as_of, corrected, bundle_root)
    plan = hp.haulage_plan(forecasts, hp.trip_capacity(clean_log(spark, folder)), resolved_plan(spark, folder, as_of))
    return _write(plan, spark, "haulage_plan_corrected" if corrected else "haulage_plan", out)


def haulage_plan_job(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    bundle_root: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """The next-day haulage plan of every site, written and read back."""
    return _haulage(spark, folder, as_of, False, bundle_root, out)


def haulage_plan_corrected_job(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    bundle_root: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """The haulage plan from leakage-free features and a bundle trained in corrected mode."""
    return _haulage(spark, folder, as_of, True, bundle_root, out)


def week_ahead_plan_job(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 7,
    bundle_root: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """The haulage plan of every site for each of the next ``days`` days, written and read back.

    Days are forecast in order with the saved leakage-free model: a day's forecast, and the fruit its
    planned trips leave behind, are the history of the days after it.  The first day is the next-day
    plan.  Without a saved bundle one is trained and saved first; with ``bundle_root``
    forecasts are then NULL.
    """
    bundle = saved_bundle(spark, folder, True, bundle_root)
    ensure_checkpoint_dir(spark)
    first, clean = target_day(as_of), clean_log(spark, folder)
    known = timeline(spark, folder, corrected=True).filter(F.col("day") < F.lit(first)).select(*KEYS, "day", *feat.SERIES.values())
    history = feat.newest_rows(known, feat.SCORING_HISTORY_ROWS).checkpoint()
    defaults = sites(spark, folder).join(hp.default_plan(clean), KEYS, "left").join(hp.trip_capacity(clean), KEYS, "left").checkpoint()
    week = plans(spark, folder).filter(F.col("target_day").between(F.lit(first), F.lit(first + dt.timedelta(days - 1)))).checkpoint()
    found = []
    for k in range(days):
        target = first + dt.timedelta(k)
        resolved = hp.resolve_plan(defaults, defaults.drop("capacity_kg"), week, target)
        forecasts = fc.forecast(bundle, feat.next_day_features(resolved, history, target, corrected=True), True)
        day = hp.haulage_plan(forecasts, defaults.select(*KEYS, "capacity_kg"), resolved).checkpoint()
        found.append(day)
        history = history.unionByName(day.select(*KEYS, F.col("target_day").alias("day"), F.col("forecast_kg").alias("production_kg"), F.col("expected_backlog_kg").alias("backlog_kg")))
    return _write(reduce(DataFrame.union, found), spark, "week_ahead_plan", out)


def forecast_backtest_job(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
    settings: ml.ModelSettings = ml.DEFAULT_SETTINGS,
) -> DataFrame:
    """Held-out accuracy of the leakage-free forecaster over the recent period.

    A corrected-mode bundle is trained and selected only on rows before the
    period (``as_of`` minus ``days``).  Each recorded day up to ``as_of`` is then forecast from what
    was known the evening before: production and backlog of earlier days, and the day's plan or, for
    what that lacks, medians of the time before the period.  Scored per site by mean absolute error and R-squared.
    """
    first = first_recent_day(as_of, days)
    features = feat.feature_table(timeline(spark, folder, corrected=True), corrected=True)
    root = work_dir(spark, "backtest_bundles")
    before = F.col("day") < F.lit(first)
    fc.retrain(spark, feat.training_rows(features).filter(before), root, corrected=True, settings=settings)
    known = hp.plans_by_day(plans(spark, folder).filter((F.col("target_day") >= F.lit(first)) & (F.to_date("planned_at") < F.col("target_day"))))
    recorded = features.filter(~before & (F.col("day") <= F.lit(as_of.date())))
    held_out = hp.with_planned_inputs(recorded, known, hp.default_plan(clean_log(spark, folder).filter(before)))
    return fc.backtest(load_bundle(spark, root, True), feat.training_rows(held_out))


def tune_forecaster_job(
    spark: SparkSession,
    folder: str,
    grid: dict[str, list[float]] = ml.SEARCH_GRID,
    settings: ml.ModelSettings = ml.DEFAULT_SETTINGS,
    parallelism: int = 8,
) -> DataFrame:
    """How well each model setting of ``grid`` forecasts later days, from leakage-free features, and the best one."""
    return ml.search_settings(training_rows_job(spark, folder, corrected=True), grid, settings, parallelism=parallelism)


def bundle_round_trip_job(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, settings: ml.ModelSettings = ml.DEFAULT_SETTINGS
) -> DataFrame:
    """Score every site with freshly fitted models and with the same models saved and loaded again."""
    trained = training_rows_job(spark, folder).persist()
    root = work_dir(spark, "round-trip")
    saved = fc.retrain(spark, trained, root, settings=settings).bundle
    loaded = load_bundle(spark.newSession(), root, False)
    if saved is not None:
        if loaded is None or saved.metadata() != loaded.metadata():
            raise AssertionError("the loaded bundle's metadata differs from the saved one's")
        if not loaded.training_rows(spark).exceptAll(trained).isEmpty() or loaded.training_rows(spark).count() != saved.n_rows:
            raise AssertionError("the loaded bundle's training rows differ from the saved ones")
    trained.unpersist()
    rows = next_day_features_job(spark, folder, as_of)
    a = fc.forecast(saved, rows).select(*KEYS, F.col("forecast_kg").alias("forecast_saved"))
    b = fc.forecast(loaded, rows).select(*KEYS, F.col("forecast_kg").alias("forecast_loaded"))
    return a.join(b, KEYS, "full")


# --------------------------------------------------------------------------- streaming


def _stream_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/store", f"{base}/checkpoint"


def _run_stream(
    spark: SparkSession, folder: str, store_root: str, checkpoint: str, after_batch=None, max_files_per_trigger: int | None = None
) -> EntryStore:
    source = table_path(folder, "entries")
    options = {"after_batch": after_batch, "max_files_per_trigger": max_files_per_trigger}
    if is_dir(spark, source):
        query = stream_entries(spark, source, store_root, checkpoint, **options)
    else:
        query = stream_entries(spark, folder, store_root, checkpoint, file_filter="entries.parquet", **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return EntryStore(spark, store_root)


def stream_entries_job(
    spark: SparkSession, folder: str, store_root: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream every submission into a fresh entry store and return the final current-entry table."""
    default_store, default_checkpoint = _stream_folder(spark, "stream_entries")
    store = _run_stream(spark, folder, store_root or default_store, checkpoint or default_checkpoint)
    return store.current()


def _retrain_from_store(spark: SparkSession, folder: str, bundle_root: str, corrected: bool = False, settings: ml.ModelSettings = ml.DEFAULT_SETTINGS):
    """A step that trains on the stored entries after a batch with actuals, once even if the batch is run again."""

    def after_batch(outcome: BatchOutcome, store: EntryStore) -> bool:
        if not outcome.has_trigger:
            return False
        cause = f"{store.root} batch {outcome.batch_id}"
        if bundle_for(spark, bundle_root, cause):
            return True
        t = tl.build_timeline(clean_log(spark, folder), store.current(), corrected)
        return fc.retrain(spark, feat.training_rows(feat.feature_table(t, corrected)), bundle_root, corrected, settings, cause=cause).path is not None

    return after_batch


def retrain_on_actuals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream submissions, retraining once for every batch holding a valid positive actual; return the triggers."""
    store_root, checkpoint = _stream_folder(spark, "retrain_on_actuals")
    retrain_step = _retrain_from_store(spark, folder, f"{store_root}/bundles")
    _run_stream(spark, folder, store_root, checkpoint, after_batch=lambda o, s: retrain_step(o, s))
    return EntryStore(spark, store_root).triggers()


def refresh_reports(
    spark: SparkSession,
    folder: str,
    store: EntryStore,
    batch_id: int,
    sites_to_refresh: DataFrame | None,
    bundle_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> None:
    """Store the batch's rows of the summary and the plan.

    Rows of ``sites_to_refresh`` (every site when ``None``) are recomputed from
    the stored entries; other sites keep their rows from earlier batches,
    which stay correct because only a touched site's timeline changed.  The
    first batch computes every site.
    """
    tables = {name: store.report(name) for name in ("summary", "plan")}
    if not all(table.files(batch_id - 1) for table in tables.values()):
        sites_to_refresh = None

    def touched(df: DataFrame) -> DataFrame:
        return df if sites_to_refresh is None else df.join(sites_to_refresh, KEYS, "left_semi")

    target = target_day(as_of)
    clean = touched(clean_log(spark, folder))
    t = tl.build_timeline(clean, touched(store.current()))
    resolved = hp.resolve_plan(touched(sites(spark, folder)), hp.default_plan(clean), plans(spark, folder), target)
    forecasts = fc.forecast(load_bundle(spark, bundle_root, False), feat.next_day_features(resolved, t, target))
    fresh_tables = {
        "summary": rep.period_summary(rep.recent_period(t, as_of)),
        "plan": hp.haulage_plan(forecasts, hp.trip_capacity(clean), resolved),
    }
    for name, fresh in fresh_tables.items():
        tables[name].add(fresh.withColumn("batch", F.lit(batch_id)), batch_id)


def refresh_outputs_job(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream submissions; after each batch retrain when it holds actuals, then refresh summary and plan.

    Only the batch's sites are recomputed, or every site after a retrain.  Returns the final stored summary.
    """
    store_root, checkpoint = _stream_folder(spark, "refresh_outputs")
    bundle_root = f"{store_root}/bundles"
    retrain_step = _retrain_from_store(spark, folder, bundle_root)

    def after_batch(outcome: BatchOutcome, store: EntryStore) -> None:
        retrained = retrain_step(outcome, store)
        refresh_reports(spark, folder, store, outcome.batch_id, None if retrained else outcome.touched_sites, bundle_root, as_of)

    _run_stream(spark, folder, store_root, checkpoint, after_batch=after_batch, max_files_per_trigger=max_files_per_trigger)
    return EntryStore(spark, store_root).report("summary").read().drop("batch")


# --------------------------------------------------------------------------- stored entry files


def write_entries_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the current entries as a JSON snapshot and read the newest complete snapshot back."""
    root = root or work_dir(spark, "entry_snapshots")
    write_entries(current_entries(spark, folder), root)
    return read_entries_snapshot(spark, root)


def read_entries_job(spark: SparkSession, entry_folder: str) -> DataFrame:
    """Rows of a folder of per-site JSON-array entry files."""
    return read_entry_files(spark, entry_folder)
