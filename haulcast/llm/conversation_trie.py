"""The tree of conversation beginnings, from double-array tries over ranges of sorted conversations.

A node is a distinct sequence of first turns.  Conversations are sorted by their turns' hashes and
cut into shards of bounded size, so all members of a node stand together.  Each shard packs its
turns, numbered densely, into the arrays BASE and CHECK: the child of node ``s`` by turn ``t`` is
``BASE[s] + t``, if CHECK names ``s`` there.  Walking its conversations through them gives every
node's figures.  Only nodes on a shard's first or last conversation can have members elsewhere; these
few upper nodes leave the shard with partial figures, which are merged over all shards.  Texts are
hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.llm import texts
from haulcast.session import work_dir

#: Turns in a shard, about.
SHARD_TURNS = 400_000
#: Free places that a node with several children tries before it takes new ones.
TRIES = 64

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "shared boolean, key binary, parent_key binary, words long, first_border long, last_border long, ends string"
)


def word_count(text: str) -> Column:
    """Words in a text column, 0 in null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def dense(codes: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """``codes`` numbered from 0, upper turns first, so that siblings tend to have numbers in a row."""
    order = np.argsort(depths, kind="stable")
    _, first, numbers = np.unique(codes[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    found = np.empty(len(codes), np.int64)
    found[order] = rank[numbers]
    return found


def pack(turns: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BASE and CHECK of a trie of sequences; the root is node 0, and CHECK is -1 where no node is.

    Sequence i has the dense numbers ``turns[firsts[i]:firsts[i + 1]]``.
    """
    base, check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
    check[0], used, lowest = 0, 1, 1
    sizes = np.diff(firsts)
    width = int(turns.max(initial=0)) + 1
    rows, at, depth = np.flatnonzero(sizes > 0), np.zeros(int((sizes > 0).sum()), np.int64), 0
    while len(rows):
        pairs, back = np.unique(at * width + turns[firsts[rows] + depth], return_inverse=True)
        parents, codes = pairs // width, pairs % width
        heads = np.append(np.flatnonzero(np.append(True, parents[1:] != parents[:-1])), len(parents))
        many = np.diff(heads) > 1
        places = np.empty(len(pairs), np.int64)

        def grown(end: int) -> None:
            nonlocal base, check
            if end > len(check):
                more = max(end, 2 * len(check)) - len(check)
                base, check = np.append(base, np.zeros(more, np.int64)), np.append(check, np.full(more, -1, np.int64))

        for a, b in zip(heads[:-1][many], heads[1:][many], strict=True):
            steps = codes[a:b] - codes[a]
            grown(used + steps[-1] + 1)
            free = lowest + np.flatnonzero(check[lowest:used][: 16 * TRIES] < 0)[:TRIES]
            free = np.append(free[free + steps[-1] < len(check)], used)
            place = free[np.argmax((check[free[:, None] + steps[:: max(1, len(steps) // 32)]] < 0).all(axis=1))]
            if (check[place + steps] >= 0).any():
                place = used
            places[a:b] = place + steps
            check[places[a:b]] = parents[a]
            used = max(used, int(places[b - 1]) + 1)
        alone = heads[:-1][~many]
        grown(used + len(alone))
        free = np.flatnonzero(check[lowest : used + len(alone)] < 0)[: len(alone)] + lowest
        places[alone] = free
        check[free] = parents[alone]
        if len(free):
            used, lowest = max(used, int(free[-1]) + 1), int(free[-1]) + 1
        base[parents] = places - codes
        going = sizes[rows] > depth + 1
        rows, at, depth = rows[going], places[back][going], depth + 1
    return base[:used], check[:used]


def _hashes(codes: np.ndarray) -> list[bytes]:
    """A hash of each beginning of a sequence of turns, the empty one first."""
    running = hashlib.blake2b(digest_size=16)
    found = [running.digest()]
    for code in codes:
        running.update(code.tobytes())
        found.append(running.copy().digest())
    return found


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def shard_nodes(ids: np.ndarray, codes: np.ndarray, words: np.ndarray, firsts: np.ndarray, border: int) -> pa.RecordBatch:
    """The nodes of one shard's conversations, which are sorted by their turns' ``codes`` and then ``ids``."""
    sizes = np.diff(firsts)
    depths = np.arange(len(codes)) - np.repeat(firsts[:-1], sizes)
    turns = dense(codes, depths)
    base, check = pack(turns, firsts)
    conv, depth, count, tokens, begin, ended = (np.zeros(len(check), np.int64) for _ in range(6))
    edges: list[dict[int, int]] = [{}, {}]  # depth and node along the first and the last conversation
    rows, at, level = np.arange(len(ids)), np.zeros(len(ids), np.int64), 0
    levels = []
    while len(rows):
        heads = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        nodes = at[heads]
        levels.append(nodes)
        conv[nodes], depth[nodes], count[nodes] = np.minimum.reduceat(ids[rows], heads), level, np.diff(np.append(heads, len(rows)))
        if level:
            tokens[nodes] = words[firsts[rows[heads]] + level - 1]
        begin[nodes], ended[nodes] = rows[heads], np.add.reduceat((sizes[rows] == level).astype(np.int64), heads)
        for edge, row, place in ((edges[0], 0, 0), (edges[1], len(ids) - 1, -1)):
            if rows[place] == row:
                edge[level] = int(at[place])
        going = sizes[rows] > level
        rows, at = rows[going], at[going]
        at = base[at] + turns[firsts[rows] + level]
        level += 1
    open_nodes = {}  # nodes that other shards may have too: hash, first and last border they touch
    for k, (edge, row) in enumerate(zip(edges, (0, len(ids) - 1), strict=True)):
        hashes = _hashes(codes[firsts[row] : firsts[row + 1]])
        for d, node in edge.items():
            open_nodes[node] = (hashes[d], open_nodes[node][1] if node in open_nodes else border + k, border + k)
    is_open = np.zeros(len(check), bool)
    is_open[list(open_nodes)] = True
    children = np.zeros(len(check), np.int64)
    leaves, saved = np.zeros(len(check), np.int64), np.where(is_open, 0, (count - 1) * tokens)
    for nodes in reversed(levels):
        own = nodes[~is_open[nodes]]
        leaves[own] += children[own] == 0
        for sums, values in ((children, np.ones(len(own), np.int64)), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(sums, check[own], values)
    found = np.concatenate(levels)
    shared = is_open[found]
    parents = check[found]
    borders = [open_nodes.get(int(node), (None, None, None)) if o else (None, None, None) for node, o in zip(found, shared, strict=True)]
    nothing = _digest(ids[:0])
    ends = [ids[a : a + n] if n else None for a, n in zip(begin[found], ended[found], strict=True)]
    root = found == 0
    columns = [
        pa.array(conv[found]),
        pa.array(depth[found]),
        pa.array(conv[parents], mask=root | is_open[parents]),
        *(pa.array(x[found]) for x in (count, children, leaves, saved)),
        pa.array([None if s else nothing if e is None else _digest(e) for e, s in zip(ends, shared, strict=True)], pa.string()),
        pa.array(shared),
        pa.array([b[0] for b in borders], pa.binary()),
        pa.array([open_nodes[p][0] if o and not r else None for p, o, r in zip(parents.tolist(), is_open[parents], root, strict=True)], pa.binary()),
        pa.array(tokens[found]),
        *(pa.array([b[k] for b in borders], pa.int64()) for k in (1, 2)),
        pa.array([",".join(map(str, e.tolist())) if s and e is not None else None for e, s in zip(ends, shared, strict=True)], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in _NODE.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted conversations, in shards of ``most`` turns or conversations, or one conversation more."""
    border, held, size = TaskContext.get().partitionId() << 32, [], 0

    def made() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        path, words = (rows.column(c).combine_chunks() for c in ("path", "words"))
        firsts = np.append(0, np.cumsum(path.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        return shard_nodes(rows.column("conv_id").to_numpy(), path.flatten().to_numpy(), words.flatten().to_numpy(), firsts, border)

    for batch in batches:
        lengths = batch.column("path").value_lengths().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(np.maximum(lengths, 1)) // most, prepend=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if b > a:
                held.append(batch.slice(a, b - a))
                size += int(np.maximum(lengths[a:b], 1).sum())
            if size >= most:
                yield made()
                border, held, size = border + 2, [], 0
    if held:
        yield made()


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ``ends``, read piece by piece from batches sorted by node."""
    key, running = None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], names=["key", "ends_sha256"])

    for batch in batches:
        for node, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if node == key:
                running.update(b",")
            else:
                if running:
                    yield closed()
                key, running = node, hashlib.sha256()
            running.update(piece.encode())
    if running:
        yield closed()


def merged(pieces: DataFrame) -> DataFrame:
    """Whole figures of the nodes that several shards may share, from what each shard found.

    Every such node lies on a shard's border, a first or last conversation, and borders are numbered
    in sorted order.  What lies below a node is therefore what the borders it touches add, from the
    node's own depth on in the first of them; the number of borders is twice that of the shards.
    """
    nodes = pieces.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"),
        F.first("depth").alias("depth"),
        F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"),
        F.min("first_border").alias("first_border"),
        F.max("last_border").alias("last_border"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    shared_children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = nodes.join(shared_children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = nodes.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"))
    sums = ("n_leaves", "saved_tokens")
    below = Window.partitionBy("first_border").orderBy(F.desc("depth"))
    borders = nodes.select("first_border", *sums).union(nodes.select("last_border", F.lit(0), F.lit(0))).groupBy("first_border").agg(*(F.sum(c).alias(c) for c in sums))
    so_far = borders.select(F.col("first_border").alias("border"), *(F.sum(c).over(Window.orderBy("first_border")).alias(f"{c}_so_far") for c in sums))
    whole = nodes.select(*(c for c in nodes.columns if c not in sums), *(F.sum(c).over(below).alias(c) for c in sums))
    for side, sign in (("first_border", -1), ("last_border", 1)):
        whole = whole.join(so_far.withColumnRenamed("border", side), side).select(*(c for c in whole.columns if c not in sums), *((F.col(c) + sign * F.col(f"{c}_so_far")).alias(c) for c in sums))
    ends = pieces.where("ends is not null").select("key", "first_border", "ends").repartition("key").sortWithinPartitions("key", "first_border")
    digests = ends.mapInArrow(_ends_digests, "key binary, ends_sha256 string")
    return whole.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns (``role`` and ``text``) in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` adds the ids of those
    that may have no turn.  Returns ``conv_id``, the node's smallest member, ``depth``, the parent's
    ``parent_conv_id``, and ``n_convs`` members, ``n_children``, ``n_leaves`` below it (itself, without
    children), ``saved_tokens`` (words that need no second reading if each node's last turn is read
    once, over the subtree) and ``ends_sha256``, the digest of the ids that end here, ascending and
    joined by commas.

    Turns without a number come first; of equal numbers the order follows a hash, and repeated rows
    are turns of their own.  A null role or text counts as empty.  Rows without ``conv_id`` belong to
    no conversation.  Without conversations there are no nodes, not even the root.  Other columns are
    not read.  A conversation's turns, 12 bytes each, must fit a task.
    """
    spark = turns.sparkSession
    code = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    hashed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", code.alias("code"), word_count("text").cast("int").alias("words")).alias("said"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = hashed.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths.select("conv_id", F.col("said.code").alias("path"), F.col("said.words").alias("words")).write.parquet(path := work_dir(spark, "conversation-paths"))
    ordered = spark.read.parquet(path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered.mapInArrow(lambda batches: _shards(batches, shard_turns), _NODE).write.partitionBy("shared").parquet(path := work_dir(spark, "conversation-nodes"))
    found = spark.read.schema(_NODE).parquet(path)
    upper = merged(found.where("shared")).checkpoint()
    above = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = found.where("not shared")
    inner = own.where("parent_key is null").select(columns)
    topmost = own.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("above")).select(columns)
    return inner.union(topmost).union(upper.join(above, "parent_key", "left").withColumn("parent_conv_id", F.col("above")).select(columns))
