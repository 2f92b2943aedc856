"""Forecaster training and selection.

Training rows of all sites are pooled into one model.  Candidates are ridge
regression, a random forest and gradient-boosted trees; each is scored by
R-squared on five expanding, time-ordered folds whose split is made on
distinct days, so no fold trains on a day later than one it tests and all
sites' rows of one day fall on the same side.  The best mean score wins and
all three are refit on every row.

Ridge is MLlib's.  The trees of all folds grow in the same Spark jobs (see
:mod:`haulcast.operators.trees`), and the families train side by side from a
small thread pool, as MLlib's own tuning does with its ``parallelism`` setting.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.operators import trees
from haulcast.schema import FEATURES, KEYS, LABEL, MIN_TRAINING_ROWS, MODEL_NAMES, N_FOLDS
from haulcast.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class ModelSettings:
    """Settings of the three candidate families."""

    ridge_alpha: float = 10.0
    forest_trees: int = 200
    forest_depth: int = 8
    boosted_rounds: int = 200
    boosted_rate: float = 0.05
    boosted_depth: int = 6
    seed: int = 42
    # Stored training rows have at least so many partitions, and more for tables with more rows than these hold.
    partitions: int = 4
    partition_rows: int = 500_000
    features: list[str] = field(default_factory=lambda: list(FEATURES))


DEFAULT_SETTINGS = ModelSettings()


# --------------------------------------------------------------------------- scaling


def feature_stats(rows: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature: one aggregate, 40 numbers to the driver."""
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    r = rows.agg(*aggs).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in features}


def standardize(rows: DataFrame, features: list[str] = FEATURES, keys: list[str] = KEYS) -> DataFrame:
    """One row per training row and feature: its value and z-score over the pooled rows.

    The deviation is the population one; a constant feature gets z = 0.
    """
    stats = feature_stats(rows, features)

    def z(c: str) -> Column:
        m, s = stats[c]
        v = F.col(c).cast("double")
        if s is None or s == 0 or m is None:
            return F.lit(0.0)
        return (v - F.lit(m)) / F.lit(s)

    cells = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), z(c).alias("z")) for c in features]
    )
    return rows.select(*keys, "day", F.inline(cells))


# --------------------------------------------------------------------------- folds


def day_index(rows: DataFrame) -> DataFrame:
    """Distinct days of ``rows`` numbered 0..n-1 in order, with ``n_days`` on every row.

    The table has one row per calendar day in the data's span, so it stays
    small however many sites there are; the global numbering runs over it alone.
    """
    everything = Window.partitionBy()
    return (
        rows.select("day")
        .distinct()
        .select(
            "day",
            (F.row_number().over(Window.orderBy("day")) - 1).alias("day_index"),
            F.count("*").over(everything).alias("n_days"),
        )
    )


def fold_bounds(n_days: int, n_folds: int = N_FOLDS) -> list[tuple[int, int]]:
    """``(start, end)`` day indexes of each fold's test block; training is every index below ``start``."""
    t = n_days // (n_folds + 1)
    return [(n_days - (n_folds - i) * t, n_days - (n_folds - 1 - i) * t) for i in range(n_folds)]


def with_day_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with ``day_index``, and the number of distinct days.

    The days are bounded by the calendar span, so they are numbered on Spark's driver and sent to the rows.
    """
    days = sorted(r["day"] for r in rows.select("day").distinct().collect())
    numbered = rows.sparkSession.createDataFrame(list(zip(days, range(len(days)), strict=True)), "day date, day_index int")
    return rows.join(F.broadcast(numbered), "day"), len(days)


def time_folds(rows: DataFrame, n_folds: int = N_FOLDS, keys: list[str] = KEYS) -> DataFrame:
    """One row per training row and fold in which it trains or tests, with its ``role``.

    Fold ``i`` tests the ``t = n // (n_folds + 1)`` days from index
    ``n - (n_folds - i) * t`` and trains on every earlier day; the bounds are
    column expressions, so the whole assignment is one plan.
    """
    days = day_index(rows)
    i = F.col("fold")
    idx, n = F.col("day_index"), F.col("n_days")
    t = F.floor(n / (n_folds + 1))
    start = n - (F.lit(n_folds) - i) * t
    end = n - (F.lit(n_folds - 1) - i) * t
    return (
        rows.select(*keys, "day")
        .join(F.broadcast(days), "day")
        .select(*keys, "day", "day_index", "n_days", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold"))
        .filter(idx < end)
        .select(*keys, "day", i.cast("int").alias("fold"), F.when(idx < start, "train").otherwise("test").alias("role"))
    )


# --------------------------------------------------------------------------- scoring


def r2_column(label: Column, prediction: Column) -> Column:
    """``1 - SSE / SST`` around the group's own label mean; for a constant label 1 if exact, else 0."""
    sse = F.sum((label - prediction) ** 2)
    sst = F.var_pop(label) * F.count(label)
    return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(1 - sse / sst)


def r2_by_group(predictions: DataFrame, by: list[str], label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """R-squared and row count of ``prediction`` against ``label`` per group of ``by``."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n"), r2_column(F.col(label).cast("double"), F.col(prediction).cast("double")).alias("r2")
    )


# --------------------------------------------------------------------------- estimators


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features")


def ridge_penalty(rows: DataFrame, alpha: float, label: str = LABEL) -> float:
    """MLlib ``regParam`` equal to a penalty of ``alpha`` on standardized coefficients.

    MLlib averages the squared error over the n rows and scales the penalty by
    the label's deviation, so ``alpha * stddev_pop(label) / n`` minimises
    ``SSE + alpha * |coef|^2`` on z-scored features.
    """
    r = rows.agg(F.count("*").alias("n"), F.stddev_pop(F.col(label)).alias("s")).first()
    if not r["n"] or not r["s"]:
        return 0.0
    return alpha * r["s"] / r["n"]


def ridge(rows: DataFrame, settings: ModelSettings) -> PipelineModel:
    """Ridge regression on standardized features with a free intercept."""
    regression = LinearRegression(
        labelCol=LABEL,
        solver="normal",
        regParam=ridge_penalty(rows, settings.ridge_alpha),
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
    )
    return Pipeline(stages=[_assembler(settings.features), regression]).fit(rows)


def fit_until(name: str, rows: DataFrame, limits: list[int | None], settings: ModelSettings = DEFAULT_SETTINGS) -> list[PipelineModel]:
    """One model of the family per limit, fitted on the rows whose ``day_index`` lies below it; ``None`` takes all rows."""
    if name == "ridge":
        return [ridge(rows if limit is None else rows.filter(F.col("day_index") < limit), settings) for limit in limits]
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}")
    training = trees.prepare(rows, settings.features, LABEL, limits)
    try:
        if name == "forest":
            fitted = trees.fit_forest(training, settings.features, settings.forest_trees, settings.forest_depth, settings.seed)
        else:
            fitted = trees.fit_boosted(training, settings.features, settings.boosted_rounds, settings.boosted_rate, settings.boosted_depth)
    finally:
        training.blocks.unpersist()
    return [PipelineModel(stages=[model]) for model in fitted]


def fit(name: str, rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> PipelineModel:
    """Fit one family on ``rows`` (training rows with the settings' features and the label)."""
    return fit_until(name, rows, [None], settings)[0]


def ridge_terms(model: PipelineModel, rows: DataFrame, features: list[str] = FEATURES) -> list[tuple[str, float]]:
    """Ridge coefficients on the z-score scale, and the intercept (the label mean)."""
    lr = model.stages[-1]
    stats = feature_stats(rows, features)
    coefs = lr.coefficients.toArray()
    out = [(c, float(coefs[i]) * float(stats[c][1] or 0.0)) for i, c in enumerate(features)]
    intercept = float(lr.intercept) + sum(float(coefs[i]) * float(stats[c][0] or 0.0) for i, c in enumerate(features))
    return out + [("intercept", intercept)]


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).drop("features")


# --------------------------------------------------------------------------- selection


def prepared(rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Training rows dealt out by site and day to sorted partitions, whose number follows the rows alone.

    Equal rows then lie alike, whatever the cores or the input's order.
    """
    order = [*KEYS, "day", F.xxhash64(*settings.features)]
    partitions = max(settings.partitions, math.ceil(rows.count() / settings.partition_rows))
    return rows.repartition(partitions, *KEYS, "day").sortWithinPartitions(*order)


def indexed_folds(rows: DataFrame, settings: ModelSettings, n_folds: int = N_FOLDS) -> tuple[DataFrame, list[tuple[int, int]]]:
    """The training rows with their day's number, stored and cached for many fits, and the folds' bounds."""
    indexed, n_days = with_day_index(rows)
    # Written to the shared checkpoint folder: many fits then read a short
    # lineage, and a lost executor costs a re-read, not a rebuild of the features.
    ensure_checkpoint_dir(indexed.sparkSession)
    return prepared(indexed, settings).checkpoint(eager=True).persist(), fold_bounds(n_days, n_folds)


def score_fold(indexed: DataFrame, bounds: tuple[int, int], model: PipelineModel) -> float:
    """R-squared of a model, trained on the days before, on one fold's test days; NaN without rows."""
    start, end = bounds
    day = F.col("day_index")
    r = r2_by_group(predict(model, indexed.filter((day >= start) & (day < end))), []).first()
    return float(r["r2"]) if r is not None and r["r2"] is not None else math.nan


def fit_all(
    rows: DataFrame,
    models: list[str] = MODEL_NAMES,
    settings: ModelSettings = DEFAULT_SETTINGS,
    n_folds: int = N_FOLDS,
    parallelism: int = 8,
    refit: bool = True,
) -> tuple[list[tuple[str, int, float]], dict[str, PipelineModel]]:
    """Cross-validate every family on the time-ordered folds and, with ``refit``, fit each on all rows.

    Returns ``(model, fold, r2)`` per family and fold, and the refit models.
    The families train side by side; the indexed rows are checkpointed once for all of them.
    """
    indexed, bounds = indexed_folds(rows, settings, n_folds)
    limits = [start for start, _ in bounds] + [None] * refit

    def family(name: str) -> tuple[list[tuple[str, int, float]], PipelineModel]:
        found = fit_until(name, indexed, limits, settings)
        return [(name, i, score_fold(indexed, b, found[i])) for i, b in enumerate(bounds)], found[-1]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            done = list(pool.map(family, models))
    finally:
        indexed.unpersist()
    return [score for scores, _ in done for score in scores], {m: last for m, (_, last) in zip(models, done, strict=True)} if refit else {}


def cross_validate(
    rows: DataFrame,
    models: list[str] = MODEL_NAMES,
    settings: ModelSettings = DEFAULT_SETTINGS,
    n_folds: int = N_FOLDS,
    parallelism: int = 8,
) -> list[tuple[str, int, float]]:
    """``(model, fold, r2)`` for every family and time-ordered fold."""
    return fit_all(rows, models, settings, n_folds, parallelism, refit=False)[0]


def mean_scores(fold_scores: list[tuple[str, int, float]]) -> dict[str, float]:
    """Plain mean of each model's fold scores."""
    by: dict[str, list[float]] = {}
    for m, _, r in fold_scores:
        by.setdefault(m, []).append(r)
    return {m: sum(v) / len(v) for m, v in by.items()}


def best_model(scores: dict[str, float]) -> str | None:
    """Highest score; exact ties go to ridge, then forest, then boosted, then by name."""
    usable = [(m, r) for m, r in scores.items() if r is not None and not math.isnan(r)]
    if not usable:
        return None
    order = {m: i for i, m in enumerate(MODEL_NAMES)}
    return min(usable, key=lambda mr: (-mr[1], order.get(mr[0], len(order)), mr[0]))[0]


#: The setting that a search varies in each family, as it is called and as :class:`ModelSettings` has it.
SEARCHED = {"ridge": ("penalty", "ridge_alpha"), "forest": ("depth", "forest_depth"), "boosted": ("depth", "boosted_depth")}
SEARCH_GRID = {"ridge": [1.0, 10.0, 100.0], "forest": [4, 8], "boosted": [4, 6]}


def search_settings(
    rows: DataFrame,
    grid: dict[str, list[float]] = SEARCH_GRID,
    settings: ModelSettings = DEFAULT_SETTINGS,
    min_rows: int = MIN_TRAINING_ROWS,
    parallelism: int = 8,
) -> DataFrame:
    """Each candidate of ``grid`` with its mean R-squared over the time-ordered folds, and which is best.

    ``grid`` has the values to try for each family.  Candidates share one stored copy of the rows, and
    their fits run together.  Ties go to ridge, then forest, then boosted, then the smaller value.  With
    fewer than ``min_rows`` rows nothing is fitted: scores are NULL and none is best.
    """
    tried = [(name, value) for name in MODEL_NAMES for value in sorted(set(grid.get(name, [])))]
    rows = rows.persist()
    try:
        n = rows.count()
        means: dict[tuple[str, float], float | None] = dict.fromkeys(tried)
        if n >= min_rows:
            indexed, bounds = indexed_folds(rows, settings)
            try:
                def mean_score(candidate: tuple[str, float]) -> float:
                    name, value = candidate
                    found = fit_until(name, indexed, [start for start, _ in bounds], replace(settings, **{SEARCHED[name][1]: value}))
                    return sum(score_fold(indexed, b, model) for b, model in zip(bounds, found, strict=True)) / len(bounds)

                with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                    # The slowest fits start first.
                    scores = dict(zip(reversed(tried), pool.map(mean_score, reversed(tried)), strict=True))
            finally:
                indexed.unpersist()
            means |= {c: None if math.isnan(r) else r for c, r in scores.items()}
    finally:
        rows.unpersist()
    usable = [c for c in tried if means[c] is not None]
    best = max(usable, key=lambda c: means[c]) if usable else None  # the first of equal ones
    found = [(name, SEARCHED[name][0], float(value), means[name, value], (name, value) == best, n) for name, value in tried]
    return rows.sparkSession.createDataFrame(found, "model string, setting string, value double, mean_r2 double, best boolean, n_rows long")


CV_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("mean_r2", T.DoubleType()),
    ]
)


def cross_validation_table(spark: SparkSession, fold_scores: list[tuple[str, int, float]]) -> DataFrame:
    means = mean_scores(fold_scores)
    return spark.createDataFrame([(m, i, r, means[m]) for m, i, r in fold_scores], CV_SCHEMA)


def enough_rows(n_rows: int, min_rows: int = MIN_TRAINING_ROWS) -> bool:
    return n_rows >= min_rows
