"""Reports over the registry of past forecaster retrains.

Each run's scores are a short array inside its own row, so the winner and
the per-model rows are computed with array functions row by row: no shuffle,
however many runs the registry holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.dates import date_label
from haulcast.schema import MODEL_NAMES


def _usable(s: Column) -> Column:
    return s.isNotNull() & s["r2"].isNotNull() & ~F.isnan(s["r2"])


def model_rank(name: Column) -> Column:
    """Tie-break order of model names: ridge, forest, boosted, then any other name."""
    rank = F.lit(len(MODEL_NAMES))
    for i, m in reversed(list(enumerate(MODEL_NAMES))):
        rank = F.when(name == m, F.lit(i)).otherwise(rank)
    return rank


def best_score(scores: Column) -> Column:
    """``struct(neg_r2, rank, model)`` of the winning score, or NULL without a usable one.

    The highest r2 wins; exact ties go to ridge, then forest, then boosted, then
    the name in text order.  A missing or NaN r2 never wins.
    """
    keyed = F.transform(
        F.filter(scores, _usable),
        lambda s: F.struct((-s["r2"]).alias("neg_r2"), model_rank(s["model"]).alias("rank"), s["model"].alias("model")),
    )
    return F.array_min(keyed)


def pick_best(runs: DataFrame) -> DataFrame:
    """One row per run: its best model and that model's score (NULL when no score is usable)."""
    best = best_score(F.col("scores"))
    return runs.select("run_id", best["model"].alias("best_model"), (-best["neg_r2"]).alias("best_r2"))


def per_model_scores(scores: Column) -> Column:
    """One ``struct(model, r2)`` per distinct model, with its largest usable r2 (NULL if none)."""
    present = F.filter(scores, lambda s: s.isNotNull())
    models = F.array_distinct(F.transform(present, lambda s: s["model"]))
    return F.transform(
        models,
        lambda m: F.struct(
            m.alias("model"),
            F.array_max(F.transform(F.filter(present, lambda s: (s["model"] == m) & _usable(s)), lambda s: s["r2"])).alias("r2"),
        ),
    )


def model_leaderboard(runs: DataFrame) -> DataFrame:
    """One row per run and scored model: r2, whether it is the run's winner, and the training time to the minute."""
    best = best_score(F.col("scores"))
    return (
        runs.select(
            "run_id",
            F.explode(per_model_scores(F.col("scores"))).alias("s"),
            best["model"].alias("_best"),
            date_label(F.col("trained_at"), "minute").alias("trained_label"),
        )
        .select(
            "run_id",
            F.col("s.model").alias("model"),
            F.col("s.r2").alias("r2"),
            F.coalesce(F.col("s.model") == F.col("_best"), F.lit(False)).alias("active"),
            "trained_label",
        )
    )
