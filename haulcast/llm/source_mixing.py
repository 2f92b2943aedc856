"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over its share of the
input.  A document is repeated as often as a Poisson variable with that mean says, drawn by
inverting the distribution at a number that a hash of the document gives.  So each document is
decided alone, any retry decides alike, and sources need no sorting or counting beyond their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.session import ensure_checkpoint_dir

#: Without given targets a source weighs its characters to this power, which lifts small sources.
TEMPER = 0.7
#: Sources up to this many are sent to every task; more are joined by a shuffle.
SENT_SOURCES = 10_000
SEED = 17


def repetition_rates(docs: DataFrame, targets: dict[str | None, float] | None = None, size: float = 1.0) -> DataFrame:
    """``source`` and ``rate``, how often its documents are repeated on average.

    ``targets`` gives sources their weights in the output, in characters; sources left out weigh 0.
    Without it, weights are tempered by :data:`TEMPER`.  The output has ``size`` times the
    input's characters.  A null source is a source too; empty texts count as one character.
    """
    chars = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    sizes = docs.groupBy("source").agg(F.sum(chars).cast("double").alias("chars"))
    if targets is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(TEMPER)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in targets.items()], "target string, weight double")
        weighed = sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("target")), "left").fillna(0.0, ["weight"])
    total = weighed.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    share = F.try_divide(F.col("weight"), F.col("all_weight"))
    return weighed.join(F.broadcast(total)).select("source", F.coalesce(share * F.col("all_chars") * F.lit(size) / F.col("chars"), F.lit(0.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... as far as doubles tell it from 1."""
    last = (rate + 12 * F.sqrt(rate) + 24).cast("int")
    grow = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums")),
        lambda a, k: F.struct(
            (a["log"] + F.log(rate) - F.log(k.cast("double"))).alias("log"),
            F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + F.exp(a["log"] + F.log(rate) - F.log(k.cast("double"))))).alias("sums"),
        ),
    )
    return F.when(rate > 0, grow["sums"]).otherwise(F.array(F.lit(1.0)))


def mix(docs: DataFrame, targets: dict[str | None, float] | None = None, size: float = 1.0, seed: int = SEED, number: str = "copy") -> DataFrame:
    """``docs`` with each row repeated 0, 1 or more times, in an order shuffled over all partitions.

    Adds the column that ``number`` names after those of ``docs``, counting a row's copies from 1; a
    column of that name is replaced.  A null source is a source too, a null text counts as empty,
    equal rows are repeated alike, and an empty table stays empty.
    """
    rates = repetition_rates(docs, targets, size)
    steps = rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps")).checkpoint()
    if steps.count() <= SENT_SOURCES:
        steps = F.broadcast(steps)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    repeated = (
        docs.drop(number)
        .withColumn("_drawn", drawn)
        .join(steps, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_times", F.size(F.filter("_steps", lambda p: p <= F.col("_drawn"))))
    )
    copies = repeated.where("_times > 0").withColumn(number, F.explode(F.sequence(F.lit(1), F.col("_times")))).drop("_source", "_steps", "_times", "_drawn")
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "text", number)
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, small sources lifted, repeated and shuffled for training."""
    ensure_checkpoint_dir(spark)
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
