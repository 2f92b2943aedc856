"""Text quality from random-indexing word vectors and a small neural network.

Every word gives two terms: the word itself, and its form (case, punctuation, whether it repeats
the word before).  A term's vector is the sum of fixed random vectors of the terms near it in all
documents, which tasks add up for their texts and Spark over all tasks.  A document is the mean of its
terms' vectors; a network with one hidden layer turns that into a probability, calibrated by one
temperature on documents set aside.  The network learns from ``SAMPLE`` labelled documents at most.
Only term vectors, the sample's means and its labels reach the driver; every document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from haulcast.llm import texts
from haulcast.llm.context_tree import remainder

#: Labelled documents to learn from, at most, chosen by a hash of their key.
SAMPLE = 5000
#: Rows of the vector table for words and for forms, and the vectors' length.
WORDS, FORMS, WIDTH = 1 << 16, 1 << 12, 48
#: Blocks in which tasks hand on what they add to the vector table.
BLOCKS = 256
#: Neighbours on each side that shape a term's vector.
REACH = 2
HIDDEN, STEPS, SEED = 32, 400, 5

_KIND = np.arange(256, dtype=np.uint64)  # punctuation counts as itself, letters and digits by kind
for _kind, _span in ((0, range(128, 256)), (1, range(65, 91)), (2, range(97, 123)), (3, range(48, 58))):
    _KIND[list(_span)] = _kind


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word and form of every word, as rows of the vector table, and where each text's words begin."""
    data, bounds = texts.utf8(column)
    starts, ends, firsts = texts.word_spans(data, bounds)
    hashes = texts.hash_spans(texts.lower(data), starts, ends)
    if not len(hashes):
        return np.zeros((0, 2), np.int64), firsts
    repeats = np.append(False, hashes[1:] == hashes[:-1])
    repeats[firsts[:-1][firsts[:-1] < len(hashes)]] = False
    form = repeats.astype(np.uint64)
    for at in (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
        form = form * np.uint64(256) + _KIND[data[at]]
    return np.stack([hashes % np.uint64(WORDS), WORDS + texts.mix(form) % np.uint64(FORMS)], axis=1).astype(np.int64), firsts


def index_vectors() -> np.ndarray:
    """Fixed random vectors of all terms, mostly zeros."""
    return np.random.default_rng(SEED).choice(np.array([-1, 0, 0, 0, 0, 1], np.int8), (WORDS + FORMS, WIDTH))


def near_sums(index: np.ndarray, found: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms and what the texts' words add to their vectors.

    A word gets the forms of the words up to ``REACH`` away and its own; a form gets these words and
    the others' forms.
    """
    if not len(found):
        return
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    own = index[found[:, 1]]
    words, forms = index[found[:, 0]], own.copy()
    near = [words.copy(), forms]
    for gap in range(1, REACH + 1):
        same = (text[gap:] == text[:-gap])[:, None]
        for sums, values in zip(near, (words, own), strict=True):
            sums[gap:] += values[:-gap] * same
            sums[:-gap] += values[gap:] * same
    for column, values in ((found[:, 0], forms), (found[:, 1], near[0] + forms - own)):
        order = np.argsort(column, kind="stable")
        heads = np.flatnonzero(np.diff(column[order], prepend=-1))
        yield column[order[heads]], np.add.reduceat(values[order], heads, dtype=np.int64)


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's texts add to the table of term vectors, in blocks of its rows."""
    index, sums = index_vectors(), np.zeros((WORDS + FORMS, WIDTH), np.int64)
    for batch in texts.slices(batches):
        for rows, values in near_sums(index, *terms(batch.column("text"))):
            sums[rows] += values
    for block, part in enumerate(np.split(sums, BLOCKS)):
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part.tobytes()], pa.binary())], names=["block", "sums"])


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each block over all tasks, from batches sorted by ``block``."""
    current, sums = None, 0
    for batch in batches:
        for block, part in zip(batch.column("block").to_pylist(), batch.column("sums"), strict=True):
            if block != current and current is not None:
                yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([sums.tobytes()], pa.binary())], names=["block", "sums"])
            values = np.frombuffer(part.as_buffer(), np.int64)
            current, sums = block, values + (sums if block == current else 0)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([sums.tobytes()], pa.binary())], names=["block", "sums"])


def term_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all terms from their neighbours in the texts of ``docs``, of length 1; terms that did not occur are 0."""
    kind = "block long, sums binary"
    found = docs.select("text").mapInArrow(_block_sums, kind).repartition("block").sortWithinPartitions("block").mapInArrow(_whole_blocks, kind).toArrow()
    vectors = np.zeros((BLOCKS, (WORDS + FORMS) // BLOCKS * WIDTH), np.float32)
    for block, part in zip(found.column("block").to_pylist(), found.column("sums"), strict=True):
        vectors[block] = np.frombuffer(part.as_buffer(), np.int64)
    vectors = vectors.reshape(-1, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(vectors: np.ndarray, found: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The mean vectors of each text's words and forms, side by side; 0 without words."""
    sizes = np.diff(firsts)
    means, full = np.zeros((len(sizes), 2 * WIDTH), np.float32), sizes > 0
    if full.any():
        for k in (0, 1):
            means[full, k * WIDTH : (k + 1) * WIDTH] = np.add.reduceat(vectors[found[:, k]], firsts[:-1][full]) / sizes[full, None]
    return means


@dataclass
class Classifier:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, means: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((means - self.centre) / self.spread @ w + b) @ v + c

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """For each text the probability that it is good."""
        return 1 / (1 + np.exp(-np.clip(self.logits(pool(self.vectors, *terms(column))) / self.temperature, -30, 30))).astype(np.float64)


def _fit(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Two layers fitted to labels ``y`` by Adam steps over all rows."""
    rng = np.random.default_rng(SEED)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, STEPS + 1):
        w, b, v, c = layers
        h = np.tanh(x @ w + b)
        error = (1 / (1 + np.exp(-np.clip(h @ v + c, -30, 30))) - y) / len(y)
        back = np.outer(error, v) * (1 - h * h)
        for k, slope in enumerate((x.T @ back + 1e-4 * w, back.sum(0), h.T @ error + 1e-4 * v, error.sum())):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            layers[k] = layers[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def learn(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Classifier:
    """A classifier from ``labels`` (``doc_id``, ``quality`` 1 or 0) and the texts of ``docs``.

    All texts shape the term vectors; at most ``most`` labelled documents train the network.  Null
    labels, keys and texts are left out of those, and of texts with one id the first in order is read.
    With labels of one kind only, every text gets about that label's frequency; without labels, one half.
    """
    spark = docs.sparkSession
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality"))
    vectors = term_vectors(docs)
    shared = spark.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            means = pool(shared.value, *terms(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.FixedSizeListArray.from_arrays(pa.array(means.ravel()), 2 * WIDTH).cast(pa.list_(pa.float32()))], names=["doc_id", "quality", "means"])

    kinds = ", ".join(f"{c} {sample.schema[c].dataType.simpleString()}" for c in ("doc_id", "quality"))
    rows = sample.select("doc_id", "quality", "text").mapInArrow(pooled, f"{kinds}, means array<float>").toArrow().sort_by("doc_id")
    y = rows.column("quality").to_numpy().astype(np.float64)
    means = rows.column("means").combine_chunks().flatten().to_numpy().reshape(-1, 2 * WIDTH)
    if not len(y):
        return Classifier(vectors, np.zeros(2 * WIDTH), np.ones(2 * WIDTH), [np.zeros((2 * WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())])
    model = Classifier(vectors, means.mean(0), means.std(0) + 1e-3, [])
    aside = np.arange(len(y)) % 5 == 4
    x = (means - model.centre) / model.spread
    model.layers = _fit(x[~aside], y[~aside])
    if aside.any():
        logits = model.logits(means[aside])
        loss = lambda t: np.logaddexp(0, np.where(y[aside] > 0, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(0.5, 8, 41), key=loss))
    return model


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, as the last column.

    A null or empty text has a score too, repeated rows and null keys keep theirs, and an empty table
    gives an empty one.  A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            yield batch.append_column("score", pa.array(shared.value.probabilities(batch.column("text"))))

    return docs.mapInArrow(apply, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def keep_good(docs: DataFrame, model: Classifier, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose texts score ``least`` or more, with all their columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            yield batch.filter(pa.array(shared.value.probabilities(batch.column("text")) >= least))

    return docs.mapInArrow(apply, docs.schema)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a third of the keys is held out of training."""
    texts.prepare(spark)
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs.select("doc_id", "text"), learn(docs, labels.where(remainder("doc_id", 3) != 1)))
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
