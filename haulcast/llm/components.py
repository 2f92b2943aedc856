"""Connected components of a table of links, and comparing the members of large groups in cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nodes that a task's union-find holds before it passes its groups on.
HELD_NODES = 500_000


def joined_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the links of one partition into groups; each node that is not its group's smallest points to that."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    def groups() -> pa.RecordBatch:
        found = [(x, r) for x in list(parent) if (r := root(x)) != x]
        parent.clear()
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > HELD_NODES:
            yield groups()
    yield groups()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of the links ``a``, ``b``.

    Each partition first joins its own links.  Then every node's larger neighbours, and after that
    its smaller ones, are tied to the smallest neighbour, until nothing changes.  No node's links
    need to fit one task.
    """
    links = links.where("a != b").mapInArrow(joined_links, "a long, b long").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = tied.where("a != b").distinct().checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def in_cells(members: DataFrame, sizes: DataFrame, key: str, item: str, block: int) -> DataFrame:
    """Deal each group's members out to cells in which all its pairs meet, about ``2 * block`` rows each.

    ``members`` has ``key`` and ``item``, ``sizes`` has ``key`` and the group's size ``n``; groups
    without a size are left out.  Each member belongs to one of the group's blocks (``own_block``)
    and goes to the cells ``i``, ``j`` of that block with every block.  Only the cell of one block
    with itself pairs members of the same block.
    """
    blocks = sizes.select(key, F.ceil(F.col("n") / block).cast("int").alias("_blocks"))
    placed = members.join(blocks, key).withColumn("own_block", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    spread = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return spread.withColumn("i", F.least("own_block", "_other")).withColumn("j", F.greatest("own_block", "_other")).drop("_blocks", "_other")


def whole_cells(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each cell, from batches sorted by ``key``, ``i`` and ``j``."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not len(rows):
            continue
        cells = np.stack([rows.column(c).to_numpy() for c in (key, "i", "j")])
        heads = np.append(0, np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0)) + 1)
        for a, b in zip(heads, heads[1:], strict=False):
            yield rows.slice(a, b - a)
        held = rows.slice(heads[-1])
    if held is not None:
        yield held
