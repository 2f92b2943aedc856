"""Near-duplicate vectors by sorted passes over random projections.

Each pass gives every vector a key of concatenated random hashes, the sides of random planes that
it lies on, and sorts by it.  Similar vectors tend to share the first hashes and come to lie close
together, where each is compared with the next ``WINDOW`` ones.  Links found in any pass join into
components.  Within a component all members are then compared, in cells of bounded size, so links
are counted whole even where many near copies crowd more than a window.

How many passes a vector needs depends on how crowded its surroundings are.  Each pass measures
this: the hashes that a vector shares with those a window before and after it, and its distance to their
planes, give the chance that a neighbour would have been met.  Vectors take part until the chance
to have missed one is small.  When the passes still needed would cost more than comparing those
left outright, they are compared outright, in cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import texts
from haulcast.llm.components import joined_links, connected_components, in_cells, whole_cells
from haulcast.session import work_dir

#: Cosine from which two vectors are linked.
LEAST_COSINE = 0.9
#: Passes in a round, following vectors compared in each pass, and hashes in a key.
PASSES, WINDOW, HASHES = 32, 96, 63
#: Chance to have missed a neighbour of just ``LEAST_COSINE`` below which a vector leaves the search.
MISSED = 1e-4
SEED = 11
#: Members of a component that are compared at once.
BLOCK = 1000


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = np.concatenate([c.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(c), -1) for c in chunks if len(c)])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_width(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch's rows, those with vectors of equal length together."""
    widths = np.array([len(v) for v in batch.column(column)])
    for width in np.unique(widths):
        yield batch.filter(pa.array(widths == width))


def _planes(number: int, width: int) -> np.ndarray:
    """The random planes of a pass, for vectors of this length."""
    return np.random.default_rng([SEED, number]).normal(size=(width, HASHES))


def _keys(batches: Iterator[pa.RecordBatch], first: int) -> Iterator[pa.RecordBatch]:
    """Add the keys of ``PASSES`` passes, numbered from ``first``."""
    for batch in batches:
        for part in _by_width(batch, "embedding") if len(batch) else ():
            vectors = _unit(part.column("embedding"))
            keys = np.empty((len(vectors), PASSES), np.int64)
            for k in range(PASSES):
                keys[:, k] = (vectors @ _planes(first + k, vectors.shape[1]) > 0) @ (1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, PASSES, dtype=np.int32)), pa.array(keys.ravel()))
            yield part.append_column("keys", lists)


def _met(vectors: np.ndarray, planes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Chance that a neighbour of just ``LEAST_COSINE`` shares more than ``shared`` hashes with each vector."""
    steps = np.abs(vectors @ planes) * (LEAST_COSINE / np.sqrt(1 - LEAST_COSINE**2))
    same_side = (1 + np.tanh(np.sqrt(2 / np.pi) * (steps + 0.044715 * steps**3))) / 2  # the normal distribution, closely
    return np.multiply.accumulate(same_side, axis=1)[np.arange(len(vectors)), np.minimum(shared, HASHES - 1)]


def _neighbours(batches: Iterator[pa.RecordBatch], first: int, measured: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between vectors and the ``WINDOW`` ones after them, from batches sorted by width, pass and key.

    ``measured`` receives how surely each vector has met its neighbours: minus the logarithm of the
    chance to miss one.  Where links fill much of the window, the vector's group is found already and
    meets others at its border, so their share counts as that chance too.
    """
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        numbers = rows.column("pass").to_numpy()
        kinds = rows.column("width").to_numpy().astype(np.int64) << 32 | numbers
        ids, keys = rows.column("vec_id").to_numpy(), rows.column("key").to_numpy()
        for kind in np.unique(kinds):
            own = np.flatnonzero(kinds == kind)
            vectors, names = _unit(rows.slice(own[0], len(own)).column("embedding")), ids[own]
            linked = np.zeros(len(own))
            for gap in range(1, min(WINDOW, len(own) - 1) + 1):
                near = np.flatnonzero(np.einsum("ij,ij->i", vectors[:-gap], vectors[gap:]) >= LEAST_COSINE)
                linked[near] += 1
                if len(near):
                    yield pa.RecordBatch.from_arrays([pa.array(names[near]), pa.array(names[near + gap])], names=["a", "b"])
            inner = slice(WINDOW, len(own) - WINDOW)  # vectors with a whole window on both sides
            if len(own) > 2 * WINDOW:
                shared = np.maximum(*(HASHES - np.frexp((keys[own[inner]] ^ other).astype(np.float64))[1] for other in (keys[own[: -2 * WINDOW]], keys[own[2 * WINDOW :]])))
                met = _met(vectors[inner], _planes(first + int(numbers[own[0]]), vectors.shape[1]), shared)
                sure = -np.log1p(-np.clip(np.maximum(met, linked[inner] / WINDOW), 0, 1 - MISSED))
                measured.append(pa.RecordBatch.from_arrays([pa.array(names[inner]), pa.nulls(len(sure), pa.int64()), pa.array(sure)], names=["a", "b", "sure"]))
        held = rows.slice(max(0, len(rows) - 2 * WINDOW))


def _pass_over(batches: Iterator[pa.RecordBatch], first: int) -> Iterator[pa.RecordBatch]:
    """The joined links of one partition, then what was measured there."""
    measured: list[pa.RecordBatch] = []
    for links in joined_links(_neighbours(batches, first, measured)):
        yield links.append_column("sure", pa.nulls(len(links), pa.float64()))
    yield from measured


def _outright(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each member of a cell to the first member that it can reach there."""
    for rows in whole_cells(batches, "component"):
        vectors, ids = _unit(rows.column("embedding")), rows.column("vec_id").to_numpy()
        near = vectors @ vectors.T >= LEAST_COSINE
        np.fill_diagonal(near, True)
        firsts, before = np.arange(len(ids)), None
        while before is None or (firsts != before).any():
            before = firsts
            firsts = np.where(near, firsts, len(ids)).min(axis=1)
            firsts = firsts[firsts]
        tied = np.flatnonzero(firsts != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[firsts[tied]])], names=["a", "b"])


def _dealt(cells: DataFrame, *columns: str) -> DataFrame:
    """The rows of each cell together, for :func:`whole_cells`."""
    return cells.select("component", "i", "j", "vec_id", "embedding", *columns).repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")


def find_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all near vectors of ``distinct`` (``vec_id``, ``embedding``) into their components."""
    spark = distinct.sparkSession
    kind = distinct.schema["embedding"].dataType.simpleString()
    enough = -math.log(MISSED)
    left, first, found = distinct.select("vec_id", "embedding", F.lit(0.0).alias("sure")), 0, []
    while True:
        keyed = left.select("vec_id", "embedding").mapInArrow(partial(_keys, first=first), f"vec_id long, embedding {kind}, keys array<long>")
        passes = keyed.select("vec_id", "embedding", F.size("embedding").alias("width"), F.posexplode("keys").alias("pass", "key"))
        ordered = passes.repartitionByRange("width", "pass", "key").sortWithinPartitions("width", "pass", "key", "vec_id")
        ordered.mapInArrow(partial(_pass_over, first=first), "a long, b long, sure double").write.parquet(path := work_dir(spark, "vector-passes"))
        result = spark.read.parquet(path)
        found.append(result.where("b is not null").select("a", "b"))
        first += PASSES
        gained = result.where("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("sure").alias("gained"))
        left = left.join(gained, "vec_id", "left").select("vec_id", "embedding", (F.col("sure") + F.coalesce("gained", F.lit(0.0))).alias("sure"))
        left = left.where(F.col("sure") < enough).checkpoint()
        rows, sure = left.agg(F.count("*"), F.coalesce(F.avg("sure"), F.lit(0.0))).first()
        if 2 * WINDOW * first * (enough - sure) >= rows * sure:  # passes still needed, against all pairs
            break
    members = left.select(F.size("embedding").alias("component"), "vec_id", "embedding")
    cells = in_cells(members, members.groupBy("component").agg(F.count("*").alias("n")), "component", "vec_id", BLOCK)
    found.append(_dealt(cells).mapInArrow(_outright, "a long, b long"))
    return reduce(DataFrame.union, found)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of a cell the rows it is linked with there."""
    for rows in whole_cells(batches, "component"):
        vectors, ids, copies, block = _unit(rows.column("embedding")), *(rows.column(c).to_numpy() for c in ("vec_id", "copies", "own_block"))
        near = vectors @ vectors.T >= LEAST_COSINE
        near &= block[:, None] != block if rows.column("i")[0].as_py() != rows.column("j")[0].as_py() else ~np.eye(len(ids), dtype=bool)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ copies)], names=["vec_id", "n"])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, as
    do those of different lengths and those without an id.  Equal vectors are linked without being
    compared.  The component's id is its smallest ``vec_id``, whose rows are kept.  An empty table gives
    an empty one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    fit = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows.where(fit).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).write.parquet(path := work_dir(spark, "distinct-vectors"))
    distinct = spark.read.parquet(path)
    groups = connected_components(find_links(distinct.select("vec_id", "embedding"))).withColumnRenamed("node", "vec_id").checkpoint()
    members = distinct.join(groups, "vec_id")
    cells = in_cells(members, groups.groupBy("component").agg(F.count("*").alias("n")), "component", "vec_id", BLOCK)
    counts = _dealt(cells, "own_block", "copies").mapInArrow(_counts, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    classes = distinct.join(groups, "vec_id", "left").join(counts, "vec_id", "left").select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    fits = rows.withColumn("_fit", F.when(fit, F.col("embedding")))
    found = fits.join(classes.withColumnRenamed("embedding", "_fit"), "_fit", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
    return found.withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The links of every embedding, the component it belongs to, and whether it is the one to keep."""
    texts.prepare(spark)
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
