"""Whole texts as byte arrays: bounded Arrow slices, word and shingle hashes computed with numpy.

Words are maximal runs of bytes other than the six ASCII white-space characters, compared
without regard to the case of A-Z.  A word is known by a 64-bit hash of its bytes, so two
different words meet with a chance of about one in 10^19.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import haulcast
from haulcast.session import ensure_checkpoint_dir, ship_package

#: Text bytes handled at once; a longer text is a slice of its own.
SLICE_BYTES = 256 << 10
#: Rows and bytes of one Arrow batch sent to a Python worker.
BATCH_ROWS, BATCH_BYTES = 2000, 8 << 20

#: Powers kept for hashing, of a slice of many texts; a longer text has its own.
KEPT_POWERS = 2 * SLICE_BYTES

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def prepare(spark: SparkSession) -> None:
    """Make this package importable in Python workers and keep their Arrow batches small."""
    ensure_checkpoint_dir(spark)
    ship_package(spark, haulcast)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def release_memory() -> None:
    """Give freed memory back, so that a worker waiting for its next task holds little."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` text bytes, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (one more entry ends the last); null is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`utf8`: a binary array over ``data`` whose items begin at ``bounds``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(data)]).cast(pa.binary())


def lower(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64; those that most slices need are kept."""
    if len(_powers[base]) >= n:
        return _powers[base][:n]
    steps = np.full(max(n, min(2 * n, KEPT_POWERS)), base, np.uint64)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    if len(powers) <= KEPT_POWERS:
        _powers[base] = powers
    return powers[:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each text's words begin in these (one more entry ends the last)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    dark = ~_WHITE[data]
    first, last = dark.copy(), dark.copy()
    first[1:] &= ~dark[:-1]
    last[:-1] &= ~dark[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = dark[inner]
    last[inner - 1] = dark[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's words begin."""
    data, bounds = utf8(column)
    data = lower(data)
    starts, ends, firsts = word_spans(data, bounds)
    return hash_spans(data, starts, ends), firsts


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of ``size`` words in a row; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return np.unique(mix(total))
