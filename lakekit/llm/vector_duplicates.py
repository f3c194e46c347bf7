"""Near-duplicate vectors by product quantisation.

A coarse quantiser deals all vectors out to lists; within a list, each vector is kept as a code of
its residual in every subspace.  Every vector then looks through the lists that may hold its
neighbours: distances come from a table lookup per subspace, and what may reach the threshold is
compared again by exact cosine in double precision.  The codes never lose a link, because each
carries its quantisation error; only the choice of lists is approximate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.grouping import connected_components, whole_groups

COSINE = 0.9
#: Vectors from which the quantisers are fitted.
SAMPLE = 20_000
SUBSPACES, CODEWORDS = 8, 256
#: Vectors per list aimed at, and the most lists, a broadcast of 4096 vectors.
LIST_SIZE, MOST_LISTS = 500, 4096
#: Linked unit vectors are at most this far apart.
FURTHEST = math.sqrt(2 - 2 * COSINE)
#: How far from a list's border a vector still looks into it, in standard deviations of what a step of
#: that length covers in any one direction.
REACH = 2.0
#: Vectors of a list that go to one task as a block.
BLOCK_VECTORS = 4096


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(3).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class ProductQuantiser:
    """Centres of the lists, and for each subspace its dimensions and codewords of residuals."""

    centres: np.ndarray
    parts: list[np.ndarray]
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> ProductQuantiser:
        centres = _k_means(units, lists)
        residuals = units - centres[np.argmin((centres**2).sum(axis=1) - 2 * units @ centres.T, axis=1)]
        parts = [p for p in np.array_split(np.arange(units.shape[1]), SUBSPACES) if len(p)]
        return cls(centres, parts, [_k_means(residuals[:, p], CODEWORDS) for p in parts])

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """List, codes, quantisation error and the lists to look through, for each unit vector."""
        squares = (self.centres**2).sum(axis=1)
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.centres @ self.centres.T, 0))
        distance = squares - 2 * units @ self.centres.T
        own = np.argmin(distance, axis=1)
        to_border = (distance - distance[np.arange(len(units)), own][:, None]) / 2  # times the centres' distance
        reach = FURTHEST * min(1.0, REACH / math.sqrt(units.shape[1]))
        probes = [np.flatnonzero(row) for row in to_border <= reach * apart[own]]
        residuals = units - self.centres[own]
        codes = np.zeros((len(units), len(self.parts)), np.uint8)
        error = np.zeros(len(units))
        for m, (part, words) in enumerate(zip(self.parts, self.codewords, strict=True)):
            codes[:, m] = np.argmin((words**2).sum(axis=1) - 2 * residuals[:, part] @ words.T, axis=1)
            error += ((residuals[:, part] - words[codes[:, m]]) ** 2).sum(axis=1)
        return own, codes, np.sqrt(error), probes

    def cosines(self, queries: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Approximate cosines of unit vectors with the coded ones of a list."""
        found = np.repeat((queries @ self.centres[place])[:, None], len(codes), axis=1)
        for m, (part, words) in enumerate(zip(self.parts, self.codewords, strict=True)):
            found += (queries[:, part] @ words.T)[:, codes[:, m]]
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that links lead to from each place."""
    label = np.arange(size)
    while True:
        least, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Returns the id, n_links, component_id and kept for every row.

    n_links counts the other rows whose cosine is at least COSINE, component_id is the smallest id
    that links lead to, and kept tells whether it is the row's own.  Other columns are ignored.
    Vectors that are null, zero or hold null or non-finite components and those without an id link with
    nothing, nor do vectors of different lengths.  Equal vectors are compared once.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    able = usable(F.col("vector")) & F.col("id").isNotNull()
    rows = rows.select("id", "vector", F.when(able, F.xxhash64("vector")).alias("item"))
    distinct = (
        rows.where("item is not null").groupBy("item")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("length", F.size("vector").cast("long")).checkpoint()
    )
    # One index serves lengths up to twice the smallest, with zeros behind the shorter vectors: a few indexes at most.
    doubling = F.floor(F.log2("length"))
    indexes = distinct.groupBy(doubling.alias("doubling")).agg(F.count("*").alias("total"), F.max("length").alias("width")).collect()
    found = [
        _index_links(distinct.where(doubling == i["doubling"]).withColumn(
            "vector", F.concat("vector", F.array_repeat(F.lit(0.0), (F.lit(i["width"]) - F.col("length")).cast("int")))), i["total"])
        for i in indexes
    ]
    found = reduce(DataFrame.union, found, vectors.sparkSession.createDataFrame([], "item long, other long, links long"))
    links = found.where("other is null").groupBy("item").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select("item", "other")).withColumnRenamed("node", "item")
    firsts = distinct.select("item", "first_id", "copies")
    smallest = groups.join(firsts, "item").groupBy("component").agg(F.min("first_id").alias("group_id"))
    labels = firsts.join(groups.join(smallest, "component").select("item", "group_id"), "item", "left").join(links, "item", "left")
    component = F.coalesce("group_id", "first_id", "id")
    return rows.drop("vector").join(labels, "item", "left").select(
        F.col("id").alias(id_column), F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def _index_links(distinct: DataFrame, total: int) -> DataFrame:
    """Links between distinct vectors, padded to one width: rows of item and other that join linked groups, and of item and links."""
    spark = distinct.sparkSession
    drawn = distinct.where(F.pmod(F.hash("item"), F.lit(max(1, total))) < SAMPLE).select("vector").toPandas()["vector"]
    sample = np.array(drawn.tolist() or distinct.select("vector").first()["vector"], np.float64).reshape(max(1, len(drawn)), -1)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    quantiser = spark.sparkContext.broadcast(ProductQuantiser.fit(sample, max(1, min(MOST_LISTS, total // LIST_SIZE))))

    def encode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
                units = found / np.linalg.norm(found, axis=1, keepdims=True)
                own, codes, error, probes = quantiser.value.encode(units)
                yield pa.RecordBatch.from_pydict({
                    "item": part["item"], "length": part["length"], "copies": part["copies"], "unit": pa.array([u.tobytes() for u in units], pa.binary()),
                    "list": pa.array(own, pa.int64()), "codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "error": pa.array(error), "probes": pa.array(probes, pa.list_(pa.int64())),
                })

    coded = distinct.mapInArrow(
        encode, "item long, length long, copies long, unit binary, list long, codes binary, error double, probes array<long>"
    ).checkpoint()
    sizes = F.broadcast(coded.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")))  # at most MOST_LISTS rows
    block, every = F.pmod(F.xxhash64("item"), F.col("blocks")), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    held = coded.join(sizes, "list").select("*", block.alias("entries"), F.explode(every).alias("queries"))
    asked = coded.withColumn("list", F.explode("probes")).join(sizes, "list").select("*", block.alias("queries"), F.explode(every).alias("entries"))
    cell = F.xxhash64("list", "length", "entries", "queries").alias("cell")
    columns = ["list", "item", "copies", "unit"]
    met = held.select(cell, *columns, "codes", "error").union(asked.select(cell, *columns, F.lit(None).cast("binary"), F.lit(None).cast("double")))

    def compare(batches):
        for table, starts in whole_groups(batches, "cell"):
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                part = table.slice(start, end - start).combine_chunks()
                is_entry = part["codes"].is_valid().to_numpy()
                entries, queries = part.filter(pa.array(is_entry)).combine_chunks(), part.filter(pa.array(~is_entry)).combine_chunks()
                if not len(entries) or not len(queries):
                    continue
                known, asking = _matrix(entries["unit"].chunk(0)), _matrix(queries["unit"].chunk(0))
                codes = np.frombuffer(b"".join(entries["codes"].to_pylist()), np.uint8).reshape(len(entries), -1)
                least = COSINE - 1e-9 - entries["error"].to_numpy()
                items, askers, copies = entries["item"].to_numpy(), queries["item"].to_numpy(), entries["copies"].to_numpy()
                links, pairs = np.zeros(len(queries), np.int64), []
                for at in range(0, len(queries), 512):
                    a, b = np.nonzero(quantiser.value.cosines(asking[at : at + 512], entries["list"][0].as_py(), codes) >= least)
                    a += at
                    for cut in range(0, len(a), 1 << 16):
                        i, j = a[cut : cut + (1 << 16)], b[cut : cut + (1 << 16)]
                        near = (np.einsum("ij,ij->i", asking[i], known[j]) >= COSINE) & (askers[i] != items[j])
                        np.add.at(links, i[near], copies[j[near]])
                        pairs.append((i[near], j[near] + len(queries)))
                a, b = (np.concatenate(p) for p in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int),) * 2
                every = np.concatenate([askers, items])
                group = _groups(len(every), a, b)
                joined, linked = np.flatnonzero(group != np.arange(len(every))), np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({
                    "item": pa.array(np.concatenate([every[joined], askers[linked]])),
                    "other": pa.array([*every[group[joined]].tolist(), *[None] * len(linked)], pa.int64()),
                    "links": pa.array(np.concatenate([np.zeros(len(joined), np.int64), links[linked]])),
                })

    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "item long, other long, links long").checkpoint()


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
