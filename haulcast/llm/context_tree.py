"""Language-model scores by context-tree weighting.

A text is scored as its lower-cased words, each with one space after it, and an end.  Every byte
is eight binary choices, made in the context of the bytes before it.  For each context of 0 to
``DEPTH`` bytes, counts from the training texts give a Krichevsky-Trofimov estimate of each choice;
context-tree weighting mixes the estimates of all depths by how well each context's own split has
paid off.  The model holds every context of the training texts, however many there are: contexts
that end in the same ``SPLIT`` bytes are weighed together in one task, and only the nodes of shorter
contexts, whose number the alphabet bounds, meet on the driver.  Texts are scored in blocks, each
with the chances of its own distinct grams.  Grams travel between tasks sorted, as
compressed differences, many to a row.  A word model (frequencies plus one half) serves as the
base to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import texts
from haulcast.session import work_dir

#: Bytes of context, and how many of them, the nearest ones, decide where a context is weighed.
DEPTH, SPLIT = 6, 3
#: Words whose counts are sent to every task, at most; the counts of others are joined.
SENT_WORDS = 1 << 19
#: Distinct keys that a task gathers before it adds them up.
TALLY = 3_000_000
#: Text bytes in a block, about.
BLOCK_BYTES = 16 << 20
SPACE, END = 32, 10


def byte_stream(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words, each with a space after it, and ``DEPTH`` end bytes per text; and where texts begin.

    Only the first end byte belongs to a text, the others keep texts out of each other's contexts.
    """
    sizes = np.append(0, np.cumsum(ends - starts))
    dark = np.repeat(starts - sizes[:-1], ends - starts) + np.arange(sizes[-1])
    closes = np.repeat(sizes[firsts[1:]], DEPTH)
    stream = np.insert(data[dark], np.append(sizes[1:], closes), np.append(np.full(len(starts), SPACE, np.uint8), np.full(len(closes), END, np.uint8)))
    return stream, sizes[firsts] + firsts + DEPTH * np.arange(len(firsts))


def grams(stream: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each byte that belongs to a text, and below it in an integer the ``DEPTH`` bytes before it, nearest first."""
    padded = np.append(np.full(DEPTH, END, np.uint8), stream)
    codes = np.zeros(len(stream), np.int64)
    for k in range(DEPTH + 1):
        codes |= padded[DEPTH - k : len(padded) - k].astype(np.int64) << 8 * (DEPTH - k)
    own = np.ones(len(stream), bool)
    for k in range(1, DEPTH):
        own[begins[1:] - k] = False
    return codes[own]


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, where each text's begin, grams, and where each text's begin."""
    data, bounds = texts.utf8(column)
    data = texts.lower(data)
    starts, ends, firsts = texts.word_spans(data, bounds)
    stream, begins = byte_stream(data, starts, ends, firsts)
    return texts.hash_spans(data, starts, ends), firsts, grams(stream, begins), begins - (DEPTH - 1) * np.arange(len(begins))


def _add(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.add.reduceat(counts[order], heads) if len(keys) else counts


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each stretch of rows that are equal in ``column``, with that value."""
    for batch in batches:
        values = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield values[a], batch.slice(a, b - a)


def coded(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: first all lowest bytes, then all second ones and so on, compressed."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def decoded(data: bytes) -> np.ndarray:
    """The reverse of :func:`coded`."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<i8").ravel()


def coded_grams(keys: np.ndarray) -> bytes:
    """Sorted grams by their differences."""
    return coded(np.diff(keys, prepend=0))


def decoded_grams(data: bytes) -> np.ndarray:
    return np.cumsum(decoded(data))


def decoded_logs(data: bytes) -> np.ndarray:
    """Single-precision numbers whose bits were coded as whole numbers."""
    return decoded(data).astype(np.int32).view(np.float32)


def packed(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """A block's grams and counts, a row for each of ``parts`` that has any; a subtree is in one part."""
    part = (texts.mix((keys >> 8 * (DEPTH - SPLIT) & (1 << 8 * SPLIT) - 1).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, keys, counts = part[order], keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    spans = list(zip(heads, np.append(heads[1:], len(part)), strict=True))
    columns = [pa.array(part[heads]), pa.array(np.full(len(heads), block)), *(pa.array([code(x[a:b]) for a, b in spans], pa.binary()) for code, x in ((coded_grams, keys), (coded, counts)))]
    return pa.RecordBatch.from_arrays(columns, names=["part", "block", "grams", "counts"])


def in_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every ``row`` and the ``block`` of some ``BLOCK_BYTES`` that it is in."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = block = TaskContext.get().partitionId() << 40
        held = 0
        for batch in texts.slices(batches):
            yield batch.append_column("row", pa.array(row + np.arange(len(batch)))).append_column("block", pa.array(np.full(len(batch), block)))
            row, held = row + len(batch), held + batch.column("text").nbytes
            if held >= BLOCK_BYTES:
                block, held = block + 1, 0

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(number, f"{kinds}, row long, block long")


def count_keys(blocks: DataFrame, parts: int) -> DataFrame:
    """How often words and grams occur in ``text`` where ``training`` is true.

    Words have a ``key`` and ``n`` to a row.  Grams are counted by block, as :func:`packed` gives
    them, and include those of other texts, with 0.
    """
    kinds = {"is_word": pa.bool_(), "key": pa.int64(), "n": pa.int64(), "part": pa.int64(), "block": pa.int64(), "grams": pa.binary(), "counts": pa.binary()}

    def row_batch(is_word: bool, given: pa.RecordBatch) -> pa.RecordBatch:
        columns = {name: given.column(name) if name in given.schema.names else pa.nulls(len(given), kind) for name, kind in kinds.items()}
        columns["is_word"] = pa.array(np.full(len(given), is_word))
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies, current = {True: [], False: []}, None

        def passed_on(is_word: bool) -> pa.RecordBatch:
            keys, counts = _add(tallies[is_word])
            tallies[is_word] = []
            return row_batch(is_word, pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"]) if is_word else packed(current, keys, counts, parts))

        for block, run in _runs(batches, "block"):
            if block != current and tallies[False]:
                yield passed_on(False)
            current = block
            for part in texts.slices(iter([run])):
                words, firsts, codes, begins = _read(part.column("text"))
                training = part.column("training").to_numpy(zero_copy_only=False)
                in_training = np.repeat(training, np.diff(begins))
                tallies[True].append(np.unique(words[np.repeat(training, np.diff(firsts))].view(np.int64), return_counts=True))
                tallies[False].append(np.unique(codes[in_training], return_counts=True))
                others = np.unique(codes[~in_training])
                tallies[False].append((others, np.zeros(len(others), np.int64)))
                for is_word, found in tallies.items():
                    # What is added up already stands first.
                    if sum(len(k) for k, _ in found[1:]) > max(TALLY, len(found[0][0])):
                        tallies[is_word] = [_add(found)]
                if len(tallies[True][0][0]) > TALLY:
                    yield passed_on(True)
        for is_word in (True, False):
            if tallies[is_word]:
                yield passed_on(is_word)

    return blocks.select("block", "text", "training").mapInArrow(count, "is_word boolean, key long, n long, part long, block long, grams binary, counts binary")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers."""
    shift = np.ones_like(x)
    for k in range(7):
        shift = shift * (x + k)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


#: Log gamma of whole numbers plus one half and plus one.
_HALVES, _WHOLES = _log_gamma(np.arange(4096) + 0.5), _log_gamma(np.arange(4096) + 1.0)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    last = len(_WHOLES) - 1
    found = _HALVES[np.minimum(zeros, last)] + _HALVES[np.minimum(ones, last)] - _WHOLES[np.minimum(zeros + ones, last)]
    many = np.flatnonzero(zeros + ones > last)
    found[many] = _log_gamma(zeros[many] + 0.5) + _log_gamma(ones[many] + 0.5) - _log_gamma(zeros[many] + ones[many] + 1.0)
    return found - np.log(np.pi)


class Level(NamedTuple):
    """Nodes of contexts of one length, sorted, and what weighing found for them.

    A node is the choices made so far for a byte, after a leading one, and below them the context,
    nearest byte first.  ``above`` is where the node of one context byte less is in its level.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stops: np.ndarray
    above: np.ndarray


def rise(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, inner: np.ndarray | None, lengths: int) -> list[Level]:
    """Weigh sorted nodes, then those of one context byte less, and so on for ``lengths`` levels.

    ``inner`` is the log probability that the nodes' longer contexts give; without it they have none.
    """
    levels = []
    for _ in range(lengths):
        own = _log_kt(zeros, ones)
        weighted = own if inner is None else np.logaddexp(own, inner) - np.log(2)
        stops = np.ones(len(own)) if inner is None else np.exp(own - np.log(2) - weighted)
        shorter = nodes >> 8
        first = np.append(True, shorter[1:] != shorter[:-1])[: len(nodes)]
        levels.append(Level(nodes, zeros, ones, weighted, stops, np.cumsum(first) - 1))
        heads = np.flatnonzero(first)
        nodes = shorter[heads]
        zeros, ones, inner = (np.add.reduceat(x, heads) if len(heads) else x for x in (zeros, ones, weighted))
    return levels


def sink(levels: list[Level], mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the longest contexts the chance of a one that they and shorter ones give, and the weight left for longer ones.

    ``mixed`` and ``left`` are the same of the contexts above the shortest ones, for each of these.
    """
    for k, level in enumerate(reversed(levels)):
        if k:
            mixed, left = mixed[level.above], left[level.above]
        mixed = mixed + left * level.stops * (level.ones + 0.5) / (level.zeros + level.ones + 1)
        left = left * (1 - level.stops)
    return mixed, left


def _choices(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[list[Level], np.ndarray, np.ndarray]]:
    """For each of a byte's choices the levels down from ``SPLIT``, each gram's longest node, and whether it chose a one.

    A gram that training lacks has a node without counts, which leaves all weights as they are.
    """
    symbol, context = keys >> 8 * DEPTH, keys & (1 << 8 * DEPTH) - 1
    for bit in range(8):
        nodes, at = np.unique((symbol | 256) >> 8 - bit << 8 * DEPTH | context, return_inverse=True)
        one = symbol >> 7 - bit & 1 == 1
        zeros, ones = (np.bincount(at, np.where(own, n, 0), len(nodes)).astype(np.int64) for own in (~one, one))
        yield rise(nodes, zeros, ones, None, DEPTH - SPLIT + 1), at, one


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, bytes]]]]:
    """Each part's distinct grams, their counts, and the coded grams of each block, from batches sorted by ``part``."""
    current, tallies, asked = None, [], []
    for part, run in _runs(batches, "part"):
        if part != current and asked:
            yield *_add(tallies), asked
            tallies, asked = [], []
        current = part
        for block, keys, counts in zip(*(run.column(c).to_pylist() for c in ("block", "grams", "counts")), strict=True):
            asked.append((block, keys))
            tallies.append((decoded_grams(keys), decoded(counts)))
            if sum(len(k) for k, _ in tallies[1:]) > max(TALLY, len(tallies[0][0])):
                tallies = [_add(tallies)]
    if asked:
        yield *_add(tallies), asked


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the subtrees give to the nodes right above them."""
    for keys, n, _ in _parts(batches):
        for levels, _, _ in _choices(keys, n):
            top = levels[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (top.nodes >> 8, top.zeros, top.ones, top.weighted)], names=["node", "zeros", "ones", "inner"])


def gram_logs(counts: DataFrame) -> DataFrame:
    """For each block its ``grams`` and ``logs``, the log10 probability of each one's byte after the bytes before it, as coded bits.

    ``counts`` has the grams to score and their counts in training, as :func:`packed` gives them.
    """
    dealt = counts.select("part", "block", "grams", "counts").repartition("part").sortWithinPartitions("part")
    roots = dealt.mapInArrow(_roots, "node long, zeros long, ones long, inner double").groupBy("node")
    # Decimals add up to the same sum in any order.
    found = roots.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum(F.col("inner").cast("decimal(28,9)")).cast("double").alias("inner")).toArrow().sort_by("node")
    nodes, zeros, ones, inner = (found.column(c).to_numpy() for c in ("node", "zeros", "ones", "inner"))
    top = counts.sparkSession.sparkContext.broadcast((nodes, *sink(rise(nodes, zeros, ones, inner, SPLIT), np.zeros(1), np.ones(1))))

    def logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, mixed, left = top.value
        for keys, n, asked in _parts(batches):
            total = np.zeros(len(keys))
            for levels, at, one in _choices(keys, n):
                above = np.searchsorted(nodes, levels[-1].nodes >> 8)
                chance = np.clip(sink(levels, mixed[above], left[above])[0], 1e-6, 1 - 1e-6)[at]
                total += np.log10(np.where(one, chance, 1 - chance))
            total = total.astype(np.float32)
            for block, grams in asked:
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([grams], pa.binary()), pa.array([coded(total[np.searchsorted(keys, decoded_grams(grams))].view(np.int32))], pa.binary())], names=["block", "grams", "logs"])

    return dealt.mapInArrow(logs, "block long, grams binary, logs binary")


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of every row of ``docs`` under a model of the rows where ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and an end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities of the text, and
    ``bits_per_byte``, the length of its code under the model for each byte read, the end included.  A null
    text counts as empty and is just an end.  Repeated rows and null keys each keep a row; other
    columns are not read.  Without training rows every choice has an even chance.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str, *by: str) -> DataFrame:
        table.write.partitionBy(*by).option("compression", "zstd").parquet(path := work_dir(spark, name))
        return spark.read.schema(table.schema).parquet(path)

    blocks = stored(in_blocks(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))), "context-texts")
    # Both the blocks and the grams in a part grow with the root of the table.
    parts = 64 * int(np.ceil(np.sqrt(max(1, blocks.select("block").distinct().count()))))
    counts = stored(count_keys(blocks, parts), "context-counts", "is_word")
    words = stored(counts.where("is_word").groupBy("key").agg(F.sum("n").alias("n")), "context-words")
    chances = gram_logs(counts.where("not is_word"))
    n_docs = blocks.where("training").count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, vocabulary = n_words + n_docs, distinct + (n_docs > 0)
    sent_from = total / SENT_WORDS
    found = words.where(F.col("n") >= sent_from).toArrow()
    order = np.argsort(keys := found.column("key").to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast((keys[order], found.column("n").to_numpy()[order]))
    del found, keys, order
    pa.default_memory_pool().release_unused()
    log_all, log_end = np.log10(total + 0.5 * (vocabulary + 1)), np.log10(n_docs + 0.5)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = frequent.value
        logs = np.log10(np.append(counts, 0) + 0.5)
        current, parts, asked, chances = None, [], None, None
        for block, run in _runs(batches, "block"):
            if block != current:
                current, parts, asked = block, [], None
            n_grams = run.column("row").null_count  # a block's grams come before its texts
            if n_grams:
                grams, logs_of = (run.column(c).slice(0, n_grams).to_pylist() for c in ("grams", "logs"))
                parts += [(decoded_grams(g), decoded_logs(x)) for g, x in zip(grams, logs_of, strict=True)]
            if n_grams == len(run):
                continue
            if asked is None:
                asked, chances = (np.concatenate(x) for x in zip(*parts, strict=True))
                order = np.argsort(asked)
                asked, chances, parts = asked[order], chances[order], []
            for batch in texts.slices(iter([run.slice(n_grams)])):
                hashes, firsts, codes, begins = _read(batch.column("text"))
                distinct, back = np.unique(codes, return_inverse=True)
                scores = np.add.reduceat(chances[np.searchsorted(asked, distinct)].astype(np.float64)[back], begins[:-1])
                at = np.searchsorted(keys, hashes)
                known = np.append(keys, 0)[at] == hashes
                known &= at < len(keys)
                sums = np.append(0, np.cumsum(np.where(known, logs[at], 0.0)))
                seen = np.append(0, np.cumsum(known))
                unknown = np.append(0, np.cumsum(~known))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"),
                        batch.column("doc_id"),
                        pa.array(np.diff(firsts) + 1),
                        pa.array(seen[firsts[1:]] - seen[firsts[:-1]] + (n_docs > 0)),
                        pa.array(sums[firsts[1:]] - sums[firsts[:-1]] + log_end - (np.diff(firsts) + 1) * log_all),
                        pa.array(scores),
                        pa.array(-scores / np.log10(2) / np.diff(begins)),
                        pa.ListArray.from_arrays(pa.array(unknown[firsts].astype(np.int32)), pa.array(hashes[~known].view(np.int64))),
                    ],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte", "others"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    together = blocks.select("block", "row", "doc_id", "text").unionByName(chances, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "row")
    scored = stored(together.mapInArrow(apply, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double, others array<long>"), "context-scores")
    frequent.destroy()
    rare = scored.select("row", F.explode("others").alias("key")).join(words.where(F.col("n") < sent_from), "key", "left")
    added = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_score"))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"),
        "score",
        "bits_per_byte",
    )


def remainder(key: str, by: int) -> Column:
    """The remainder of the CRC-32 of a key's text; that of a null key is 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % by, F.lit(0))


def language_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a fifth of the documents, chosen by key, is held out of training."""
    texts.prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score(docs, remainder("doc_id", 5) != 1)
    return scores.select("doc_id", (remainder("doc_id", 5) == 1).alias("held_out"), *scores.columns[1:])
