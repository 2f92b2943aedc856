"""Token counts of whole texts.

A tokenizer that splits text before it merges never joins a character with white space after
it, so a text may be cut there.  The pieces between such cuts repeat a lot.  Each task encodes
every distinct piece once, in batches of bounded bytes, keeps the lengths (or the ids), and adds
them up per text.  The result is the tokenizer's own for the whole text, special strings included.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import texts

#: Distinct pieces whose encoding a task remembers before it starts anew.
REMEMBERED = 300_000
#: Bytes of pieces given to the tokenizer at once.
ENCODE_BYTES = 1 << 16


def load(path: str) -> Callable[[list[str]], list]:
    """A function from texts to their encodings, without added special tokens; ``path`` ends in .json or .model.

    An encoding's ``len`` is its number of tokens; :func:`ids_of` gives the ids.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda batch: model.encode(batch, num_threads=1)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda batch: tokenizer.encode_batch_fast(batch, add_special_tokens=False)


def ids_of(encoding: object) -> list[int]:
    """The token ids of an encoding that a function from :func:`load` made."""
    return getattr(encoding, "ids", encoding)


def splits_at_white_space(path: str) -> bool:
    """Whether the tokenizer in ``path`` is a byte-level one that never joins a character with white space after it."""
    if not path.endswith(".json"):
        return False
    import json

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    kind = spec.get("pre_tokenizer") or {}
    strips = any(t.get("lstrip") or t.get("rstrip") or any(c.isspace() for c in t["content"]) for t in spec.get("added_tokens", []))
    return kind.get("type") == "ByteLevel" and kind.get("use_regex", True) and not kind.get("add_prefix_space") and not spec.get("normalizer") and not strips


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts may be cut: at their starts, and at ASCII white space after a character that is surely none.

    Surely none are visible ASCII characters and those of two bytes from U+00C0 on; after others,
    such as the no-break space, the text stays whole.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, white = data[:-1], texts._WHITE[data[1:]]
        plain = (before > 0x20) & (before < 0x7F)
        plain[1:] |= (before[1:] >= 0x80) & (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
        cut[1:-1] = white & plain
    cut[bounds] = True
    cut[len(data)] = False
    return np.flatnonzero(cut)


class Encoder:
    """Token counts of many texts, each distinct piece encoded once; with ``keep_ids`` their ids too."""

    def __init__(self, path: str, keep_ids: bool = False):
        self.encode, self.cuts, self.keep_ids = load(path), splits_at_white_space(path), keep_ids
        self.forget()

    def forget(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = [np.zeros(0, np.int32)], np.zeros(1, np.int64)

    def learn(self, raw: bytes, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces, ``ENCODE_BYTES`` at a time."""
        lengths, group = [], np.cumsum(ends - starts) // ENCODE_BYTES
        for members in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(group)) + 1):
            encoded = self.encode([raw[starts[i] : ends[i]].decode("utf-8") for i in members])
            lengths += [len(x) for x in encoded]
            if self.keep_ids:
                self.ids.append(np.fromiter(chain.from_iterable(map(ids_of, encoded)), np.int32))
        rows = len(self.ends) - 1 + np.arange(len(starts))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int64)])
        self.ids = [np.concatenate(self.ids)]
        order = np.argsort(both := np.concatenate([self.hashes, hashes]))
        self.hashes, self.rows = both[order], np.concatenate([self.rows, rows])[order]

    def pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For every piece of the texts its row among those remembered, and where each text's pieces begin."""
        data, bounds = texts.utf8(column)
        starts = piece_starts(data, bounds) if self.cuts else np.unique(bounds[:-1][np.diff(bounds) > 0])
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        if len(self.hashes) > REMEMBERED:
            self.forget()
        found, first, back = np.unique(texts.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(found, self.hashes, assume_unique=True)
        if new.any():
            self.learn(data.tobytes(), found[new], starts[first[new]], ends[first[new]])
        return self.rows[np.searchsorted(self.hashes, found)][back], np.searchsorted(starts, bounds)

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        rows, firsts = self.pieces(column)
        sums = np.append(0, np.cumsum(self.ends[rows + 1] - self.ends[rows]))
        return sums[firsts[1:]] - sums[firsts[:-1]]

    def tokens(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin (one more entry ends the last)."""
        rows, firsts = self.pieces(column)
        lengths = self.ends[rows + 1] - self.ends[rows]
        sums = np.append(0, np.cumsum(lengths))
        at = np.repeat(self.ends[rows] - sums[:-1], lengths) + np.arange(sums[-1])
        return self.ids[0][at], sums[firsts]


@lru_cache(maxsize=1)
def encoder(path: str, keep_ids: bool = False) -> Encoder:
    """This Python worker's encoder; later tasks of the worker go on with the pieces it knows."""
    return Encoder(path, keep_ids)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, UTF-8 bytes, tokens, and whether these exceed ``limit``, for every row of ``docs``.

    A null text counts as empty: no bytes, no tokens.  Repeated rows and null keys each keep a
    row, an empty table gives an empty one, and other columns are not read.  ``tokenizer`` is a file that every executor can open.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            n = encoder(tokenizer).counts(batch.column("text"))
            size = np.diff(texts.utf8(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(size), pa.array(n), pa.array(n > limit)], names=["key", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("key", key)


def token_counts_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    texts.prepare(spark)
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
