"""Packing tokenized documents into fixed windows, by concatenating all and cutting.

One pass encodes the documents and writes their ids with each partition's running token count.
The partitions' totals, one number each, give every partition its global offset.  A second pass
over the written ids cuts every document where a window ends.  A window that lies in one partition
is complete there; of one that spans partitions each holds some pieces, which meet by its number.
Nothing is padded but the last window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import texts
from haulcast.llm.token_counts import encoder
from haulcast.session import work_dir

#: Tokens in a window.
WINDOW = 2048
#: The id that ends each document.
END_ID = 1


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """One row per document: ``doc_id``, its little-endian 32-bit ``ids``, ``part`` and ``before``.

    ``part`` names the task that made the row, and ``before`` counts the tokens of that task's
    earlier rows.  Written out, these stay consistent whatever executors are lost later.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in texts.slices(batches):
            flat, firsts = encoder(tokenizer, True).tokens(batch.column("text"))
            flat = np.insert(flat, firsts[1:], end_id).astype("<i4")
            firsts = firsts + np.arange(len(firsts))
            ids = texts.binaries(flat, firsts * 4)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.full(len(ids), part)), pa.array(before + firsts[:-1]), ids], names=["doc_id", "part", "before", "ids"])
            before += int(firsts[-1])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part long, before long, ids binary")


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in windows of ``window`` tokens.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``ids``
    (little-endian 32-bit), ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in that
    sequence.  A null text counts as empty and holds just its end id.  Repeated rows and null keys
    are documents of their own; an empty table gives no pieces.  Other columns are not read.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "token-ids")
    encode_documents(docs, tokenizer, end_id).write.parquet(path)
    encoded = spark.read.parquet(path)
    sizes = encoded.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / 4).cast("long").alias("size")).collect()
    base, total = {}, 0
    for part, size in sorted(map(tuple, sizes)):
        base[part], total = total, total + size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "ids", 4 * texts.SLICE_BYTES):
            part, before = (batch.column(c).to_numpy() for c in ("part", "before"))
            flat, bounds = texts.utf8(batch.column("ids"))
            size = np.diff(bounds) // 4
            begin = np.array([base[p] for p in part], np.int64) + before
            pieces = (begin + size - 1) // window - begin // window + 1
            doc = np.repeat(np.arange(len(part)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[doc] // window + nth
            start = np.maximum(sequence * window - begin[doc], 0)
            stop = np.minimum((sequence + 1) * window - begin[doc], size[doc])
            ids = texts.binaries(flat, 4 * np.append(0, np.cumsum(stop - start)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, stop - start)), ids, *map(pa.array, (size[doc], sequence, begin[doc] + start - sequence * window))],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole windows, ready to train on: ``sequence_id`` and its ``ids``, from the pieces of :func:`pack`.

    A window gathers at most as many pieces as it has tokens.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(parts, F.expr("X''"), lambda a, x: F.concat(a, x["ids"])).alias("ids"))


def digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packing_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    texts.prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return digests(pack(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
