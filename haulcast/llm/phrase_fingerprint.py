"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is cut into phrases, each the shortest that has not occurred before, as a dictionary
compressor does.  Texts that would help to compress each other share many phrases.  The
fingerprint keeps the smallest hashes of a text's phrase set; two fingerprints tell the share of
phrases that the texts have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from haulcast.llm import texts

#: Hashes in a fingerprint, at most.
HASHES = 128
#: Documents in one run of neighbours, about, and the number of runs at most.
RUN_ROWS, MOST_RUNS = 256, 20_000


class Phrases:
    """The phrases of a text, which may grow at its end."""

    def __init__(self, data: bytes = b"", known: dict[int, int] | None = None, ends: list[int] | None = None, node: int = 0):
        self.known, self.ends, self.node, self.data = dict(known or {}), list(ends or [0]), node, b""
        self.read(data)

    def read(self, data: bytes) -> None:
        """Go on with more of the text."""
        known, close, node = self.known, self.ends.append, self.node
        after, free = known.get, 256 * (len(known) + 1)
        for at, byte in enumerate(data, len(self.data) + 1):
            following = after(node | byte)
            if following is None:
                known[node | byte] = free
                free += 256
                node = 0
                close(at)
            else:
                node = following
        self.node, self.data = node, self.data + data

    def grown(self, data: bytes) -> Phrases:
        """The phrases of this text with ``data`` after it; this one stays as it is."""
        longer = Phrases(known=self.known, ends=self.ends, node=self.node)
        longer.data = self.data
        longer.read(data)
        return longer

    def fingerprint(self) -> np.ndarray:
        """The smallest hashes of the phrase set, sorted; empty for an empty text."""
        ends = np.array(self.ends if self.ends[-1] == len(self.data) else [*self.ends, len(self.data)])
        hashes = texts.hash_spans(np.frombuffer(self.data, np.uint8), ends[:-1], ends[1:]) >> np.uint64(32)
        if len(hashes) > 4 * HASHES:
            hashes = np.partition(hashes, 2 * HASHES)[: 2 * HASHES]
        return np.unique(hashes)[:HASHES].astype("<u4")


def written(fingerprint: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(fingerprint.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of common phrases, 0 to 1: exact for short texts, 1 for two empty ones."""
    both = np.union1d(a, b)
    if max(len(a), len(b)) == HASHES:
        both = both[:HASHES]
    return float((np.isin(both, a) & np.isin(both, b)).mean()) if len(both) else 1.0


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` cut into runs of neighbours by ascending ``doc_id``, each followed by the next run's first document.

    Adds ``run`` and ``guest`` (true for such a follower); partitions are sorted, runs lie whole in
    one.  Null ids come first, equal ids are ordered by a hash of their text.  Run borders are
    quantiles of the ids, so only they and the runs' first ids are known to the driver.
    """
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("place"))
    runs = int(min(MOST_RUNS, max(1, docs.count() // RUN_ROWS)))
    borders = keyed.where("doc_id is not null").agg(F.percentile_approx("place", [k / runs for k in range(1, runs)] or [0.5], 10 * MOST_RUNS)).first()[0] or [0.0]
    parts = Bucketizer(splits=[float("-inf"), *sorted(set(borders)), float("inf")], inputCol="place", outputCol="run").transform(keyed).drop("place")
    # Doubles place ids near the borders of runs only; the ids themselves decide which comes first.
    firsts = parts.groupBy("run").agg(F.min("doc_id").alias("first"), F.max(F.col("doc_id").isNull()).alias("unnamed")).orderBy("run").collect()
    follow = [(None if after.unnamed else after["first"], before.run) for before, after in pairwise([*firsts, *firsts[:1]])]
    guests = F.broadcast(docs.sparkSession.createDataFrame(follow, StructType([StructField("first", docs.schema["doc_id"].dataType), StructField("before", DoubleType())])))
    places = F.array_compact(F.array(F.struct("run", F.lit(False).alias("guest")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("run"), F.lit(True).alias("guest")))))
    spread = parts.join(guests, F.col("doc_id").eqNullSafe(F.col("first")), "left").select("doc_id", "text", F.inline(places))
    return spread.repartition("run").sortWithinPartitions("run", "guest", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, compared with each other and with the next text's.

    The edited text has the last quarter of the code points replaced by the beginning of the next
    document (by ascending ``doc_id``; after the last comes the first).  A null text counts as empty.
    Repeated rows follow each other, and a single document is its own next.  An empty table gives an
    empty one.  Other columns are not read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document whose next one is still to come
        for batch in texts.slices(batches):
            out = []
            for doc_id, text, run, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "run", "guest")), strict=True):
                follows = held is not None and held["run"] == run
                if guest and not follows:
                    continue
                text = text or ""
                cut = len(text) // 4
                kept = Phrases(text[: len(text) - cut].encode())
                own = kept.grown(text[len(text) - cut :].encode()).fingerprint()
                if follows:
                    edited = held["kept"].grown(text[: held["cut"]].encode())
                    changed = edited.fingerprint()
                    near = likeness(held["own"], changed), likeness(held["own"], own)
                    out.append((held["doc_id"], held["n_chars"], hashlib.sha256(edited.data).hexdigest(), written(held["own"]), written(changed), *near))
                held = None if guest else {"doc_id": doc_id, "n_chars": len(text), "cut": cut, "kept": kept, "own": own, "run": run}
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    found = in_order(docs).mapInArrow(read, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited copy, and how alike they are."""
    texts.prepare(spark)
    return fingerprint_neighbours(spark.read.parquet(f"{folder}/documents.parquet"))
