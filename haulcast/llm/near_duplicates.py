"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

A document is the set of its five-word shingles.  Documents with equal sets are joined first and go
on as one.  In a signature, every shingle visits the slots in an order of its own and leaves a rank
that grows with each step, so that slots are filled evenly, and a document is done once no further
step can lower any slot.  Documents whose signatures agree in a band are candidates.  Each is
compared with a few pivots of its band groups on the full sets, which joins most groups with few
comparisons; what is still apart within a band group is then compared too, unless the signatures
rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import texts
from haulcast.llm.components import connected_components, in_cells, joined_links, whole_cells
from haulcast.session import work_dir

#: Words in a shingle, and the percentage of common shingles from which documents are linked.
SHINGLE, PERCENT = 5, 75
#: A pair with exactly that share meets in a band with a chance of 0.999999.
SLOTS, BANDS, ROWS = 256, 51, 5
#: The order in which slots go into bands.  A small set's slots that are near each other tend to hold
#: the same shingle, so neighbours must not fill a band.
SLOT_ORDER = np.random.default_rng(8).permutation(SLOTS)
#: Pivots of each band group.
PIVOTS = 6
#: Signatures that agree in fewer slots belong to no link: 5.5 standard deviations below the limit.
LEAST_AGREEING = 0.6
#: Members of a band group that are compared within one task.
BLOCK = 1000
#: Ids up to this many are sent to every task; more are joined by a shuffle.
SENT_IDS = 1_000_000


def signatures(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A row of ``SLOTS`` values for each set of distinct hashes; ``firsts`` tells where the sets begin."""
    sets = len(firsts) - 1
    best = np.full(sets * SLOTS, 0xFFFFFFFF, np.uint32)
    base = np.repeat(np.arange(sets) * SLOTS, np.diff(firsts))
    # Odd strides that change by a multiple of four visit every slot once.
    slot, stride, turn = hashes & np.uint64(SLOTS - 1), hashes >> np.uint64(8) | np.uint64(1), hashes >> np.uint64(16) & ~np.uint64(3)
    for rank in range(SLOTS):
        draw = texts.mix(hashes + np.uint64(rank)) >> np.uint64(40) | np.uint64(rank << 24)
        np.minimum.at(best, base + (slot & np.uint64(SLOTS - 1)).astype(np.int64), draw.astype(np.uint32))
        open_sets = (best.reshape(sets, SLOTS) >> 24).max(axis=1) > rank
        left = open_sets[base // SLOTS]
        hashes, base, slot, stride, turn = hashes[left], base[left], slot[left] + stride[left], stride[left] + turn[left], turn[left]
        if not len(hashes):
            break
    return best.reshape(sets, SLOTS)


def bands(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = texts.mix(keys + signature[:, SLOT_ORDER[k : ROWS * BANDS : ROWS]])
    return keys


def sent_signatures(signature: np.ndarray) -> np.ndarray:
    """Signatures as bytes for comparing within band groups: one per slot, then four per band.

    Slots that agree still do, so no link is ruled out that the whole signature allows.
    """
    return np.concatenate([signature.astype(np.uint8), bands(signature).astype("<u4").view(np.uint8)], axis=1)


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of all texts end to end, and where each begins."""
    hashes, firsts = texts.words(column)
    found = [texts.shingles(hashes[a:b], SHINGLE) for a, b in zip(firsts, firsts[1:], strict=False)]
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.append(0, np.cumsum([len(s) for s in found], dtype=np.int64))


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slices(batches):
        hashes, firsts = _sets(batch.column("text"))
        sums = [np.append(np.uint64(0), np.cumsum(texts.mix(hashes ^ np.uint64(k)))) for k in (1, 2)]
        keys = bands(signatures(hashes, firsts))
        digests = [pa.array((s[firsts[1:]] - s[firsts[:-1]]).view(np.int64)) for s in sums]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(firsts)), *digests, _lists(keys.ravel(), BANDS * np.arange(len(batch) + 1))], names=["doc_id", "n_shingles", "d1", "d2", "bands"])


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slices(batches):
        hashes, firsts = _sets(batch.column("text"))
        signature = signatures(hashes, firsts)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(hashes, firsts), texts.binaries(sent_signatures(signature).ravel(), (SLOTS + 4 * BANDS) * np.arange(len(batch) + 1))], names=["doc_id", "shingles", "signature"])


def only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, or with ``left_anti`` those whose is not."""
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", how)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    frame.write.parquet(path := work_dir(frame.sparkSession, name))
    return frame.sparkSession.read.parquet(path)


def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are alike enough."""
    sets = full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    others = full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    size = F.size("a_set") + F.size("b_set")
    # Sets of too different sizes can't be alike enough, whatever they hold.
    near = F.least(F.size("a_set"), F.size("b_set")) * 100 >= F.greatest(F.size("a_set"), F.size("b_set")) * PERCENT
    return pairs.join(sets, "a").join(others, "b").where(near).where(common * 100 >= (size - common) * PERCENT).select("a", "b")


def _candidates(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For rows of a cell the later rows of other components whose signatures allow a link.

    Of the bands that a pair shares, only the first one's cell gives it.
    """
    component, band, block = (rows.column(c).to_numpy() for c in ("component", "band", "own_block"))
    data, _ = texts.utf8(pa.concat_arrays(rows.column("signature").chunks))
    signature = data.reshape(len(rows), SLOTS + 4 * BANDS)
    signature, keys = signature[:, :SLOTS], np.ascontiguousarray(signature[:, SLOTS:]).view("<u4")
    within = rows.column("i")[0].as_py() == rows.column("j")[0].as_py()
    for k in range(len(rows) - 1):
        other = np.flatnonzero((component[k + 1 :] != component[k]) & ((block[k + 1 :] != block[k]) | within)) + k + 1
        other = other[(signature[other] == signature[k]).mean(axis=1) >= LEAST_AGREEING]
        other = other[(keys[other] == keys[k]).argmax(axis=1) == band[k]]
        if len(other):
            yield k, other


def _open_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each cell that are in a pair which may be a link, without their signatures."""
    for rows in whole_cells(batches, "key"):
        found = [np.append(other, k) for k, other in _candidates(rows)]
        if found:
            yield from rows.drop_columns(["signature"]).take(pa.array(np.unique(np.concatenate(found)))).to_batches()


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each cell whose full shingle sets are alike enough."""
    for rows in whole_cells(batches, "key"):
        ids, sets = rows.column("doc_id").to_numpy(), pa.concat_arrays(rows.column("shingles").chunks)
        firsts, flat = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
        sizes = np.diff(firsts)
        for k, other in _candidates(rows):
            own = flat[firsts[k] : firsts[k + 1]]
            every = np.concatenate([flat[firsts[o] : firsts[o + 1]] for o in other])
            shared = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
            common = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes[other]) - sizes[other])
            linked = other[common * 100 >= (sizes[other] + sizes[k] - common) * PERCENT]
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(linked), ids[k])), pa.array(ids[linked])], names=["a", "b"])


def _pivots(members: DataFrame) -> DataFrame:
    """Pairs of each member with its band groups' pivots: those that come first in a few random orders."""
    orders = [F.min(F.struct(F.xxhash64(F.lit(k), "doc_id"), "doc_id"))["doc_id"] for k in range(PIVOTS)]
    pivots = members.groupBy("key").agg(F.array_distinct(F.array(*orders)).alias("pivots"))
    pairs = members.join(pivots, "key").select("doc_id", F.explode("pivots").alias("pivot")).where("doc_id != pivot")
    return pairs.select(F.greatest("doc_id", "pivot").alias("a"), F.least("doc_id", "pivot").alias("b")).distinct()


def _rest(members: DataFrame, groups: DataFrame, full: DataFrame) -> DataFrame:
    """Links within band groups between different components, as far as these need them to join.

    A first pass over the signatures leaves out who can't have such a link, a second compares sets.
    """
    placed = members.join(groups, F.col("doc_id") == F.col("node"), "left").select("key", "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low != high")
    cell = ["key", "i", "j"]
    rows = in_cells(placed, mixed, "key", "doc_id", BLOCK)
    signed = rows.join(full.select("doc_id", "signature"), "doc_id").repartition(*cell).sortWithinPartitions(*cell)
    left = signed.select(*rows.columns, "signature").mapInArrow(_open_rows, rows.schema)
    whole = left.join(full, "doc_id").repartition(*cell).sortWithinPartitions(*cell)
    return whole.mapInArrow(lambda batches: joined_links(_links(batches)), "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words are compared without regard to the case of A-Z.  Documents of fewer than five words are
    one shingle.  Those without words, null texts and null ids are linked with nothing and kept.  The
    component's id is its smallest ``doc_id``, whose rows are kept.  Repeated rows each keep a row, an empty table gives an empty one, and other
    columns are not read.
    """
    sketches = _stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketch, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>"), "sketches")
    firsts = _stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2", "n_shingles").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("d1", "d2", "n_shingles", "first.*"), "distinct-sets")
    keys = firsts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("key")
    members = _stored(keys.join(shared, "key"), "band-members")
    full = _stored(only(docs.select(F.col("doc_id").cast("long"), "text"), members.select("doc_id").distinct()).mapInArrow(_full, "doc_id long, shingles array<long>, signature binary").dropDuplicates(["doc_id"]), "shingle-sets")
    links = confirmed(_pivots(members), full).checkpoint()
    more = _rest(members, connected_components(links), full)
    groups = connected_components(links.union(more))
    classes = firsts.join(groups, F.col("doc_id") == F.col("node"), "left").select("d1", "d2", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    component: Column = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    found = sketches.drop("bands").join(classes, ["d1", "d2", "n_shingles"], "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    texts.prepare(spark)
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
