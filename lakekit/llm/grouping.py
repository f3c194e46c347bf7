"""Groups of linked items: union-find in tasks, star contraction between them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spanning_links(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that hold each connected group of ``size`` items together, one fewer than its items.

    linked(item, others) tells which of the others are linked with an item.  It is asked only about
    items that no group has reached yet, so a large group costs little more than one pass.
    """
    found, rest = [], np.arange(size)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            item = reached.pop()
            hit = linked(item, rest)
            new = rest[hit].tolist()
            found += [(item, other) for other in new]
            reached += new
            rest = rest[~hit]
    return found


def whole_groups(batches, key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by a column of 64-bit keys, with where each group starts and the end."""
    waiting: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        found = pa.Table.from_batches(waiting).combine_chunks()
        keys = found[key].to_numpy()
        return found, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        if waiting and keys[0] != waiting[-1][key][-1].as_py():
            yield table()
            waiting = []
        last = int(np.searchsorted(keys, keys[-1]))  # its last group may go on in the next batch
        if last:
            waiting.append(batch.slice(0, last))
            yield table()
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield table()


def cells(block: Column, blocks: Column) -> Column:
    """Numbers of the cells that a member of a group goes to, if any two members have to meet.

    A group of one block has one cell; else there is a cell for every two blocks.
    """
    partners = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: (other != block) | (blocks == 1))
    return F.transform(partners, lambda other: F.least(block, other) * blocks + F.greatest(block, other))


def _union(batches):
    """The edges of one task, with every node linked straight to the smallest of its group."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (above := parent.get(top, top)) != top:
            top = above
        while node != top:
            parent[node], node = top, parent.get(node, node)
        return top

    for batch in batches:
        for a, b in zip(batch["node"].to_pylist(), batch["other"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for at in range(0, len(nodes), 1 << 16):
        part = nodes[at : at + (1 << 16)]
        yield pa.RecordBatch.from_pydict({"node": pa.array(part, pa.int64()), "other": pa.array([root(n) for n in part], pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """Returns node and component, the smallest node of its group, for every node with a link.

    links: pairs of 64-bit numbers in two columns.  Every node is linked to its smallest neighbour in
    turn by larger and by smaller neighbours until nothing changes, which takes few rounds.
    """
    first, second = links.columns
    edges = links.select(F.col(first).alias("node"), F.col(second).alias("other")).where("node != other")
    edges = edges.mapInArrow(_union, "node long, other long").checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = larger.where("node != other").distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = smaller.union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component")).union(edges.select("other", "other").distinct())
        before = now
