"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Documents are compared by their sets of four-word shingles.  Equal sets are one item from the start.
Items that agree in a band of their signatures meet in a bucket, where their signatures tell which
may be similar; these form families.  Each family then compares its full sets, and every group of
linked documents gets the smallest doc_id in it.

Buckets and families of any size are handled: large ones are dealt out in blocks of bounded size, of
which every two meet in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.grouping import cells, connected_components, spanning_links, whole_groups
from lakekit.llm.super_minhash import PLACES, signatures
from lakekit.llm.word_hashes import mix, word_hashes

SHINGLE_WORDS = 4
#: Least similarity of linked documents, in percent of the union of their shingles.
SIMILARITY = 80
#: Places in a band.  A pair at the least similarity agrees in none of the 32 bands once in 20 million times.
BAND = 4
#: Least share of equal places at which sets are compared in full: over five standard deviations below the least similarity.
SKETCH_SHARE = 0.6
#: Items of a bucket, and shingles of a family, that go to one task as a block.
BLOCK_ITEMS = 4096
BLOCK_SHINGLES = 1 << 21
_FACTORS = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where each text's start, with the end.

    A text with fewer words is one shingle, and one without words has none.
    """
    words, starts = word_hashes(texts)
    found = []
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        own = words[start:end]
        n = max(1, len(own) - SHINGLE_WORDS + 1) if len(own) else 0
        size = min(len(own), SHINGLE_WORDS)
        found.append(np.unique(mix(sum((own[i : i + n] * _FACTORS[i] for i in range(size)), np.zeros(n, np.uint64)))))
    return np.concatenate(found) if found else words, np.cumsum([0, *map(len, found)])


def _set_ids(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def _sketches(places: np.ndarray) -> np.ndarray:
    """Signatures cut to a byte a place."""
    return (places ^ (places >> np.uint32(8))).astype(np.uint8)


def sign_documents(documents: DataFrame) -> DataFrame:
    """Returns doc_id, n_shingles, item (a number for the set), bands (a number for each) and sketch."""

    def sign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                shingles, starts = shingle_sets(part["text"])
                places = signatures(shingles, starts)
                bands = np.zeros((len(places), PLACES // BAND), np.uint64)
                for i in range(BAND):
                    bands = mix(bands + np.arange(PLACES // BAND, dtype=np.uint64) + (places[:, i::BAND].astype(np.uint64) << np.uint64(8)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "n_shingles": pa.array(np.diff(starts).astype(np.int64)),
                    "item": pa.array(_set_ids(shingles, starts)),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), PLACES // BAND).cast(pa.list_(pa.int64())),
                    "sketch": pa.array([row.tobytes() for row in _sketches(places)], pa.binary()),
                })

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {doc_id}, n_shingles long, item long, bands array<long>, sketch binary")


def _alike(batches):
    """Links that join the items of each cell whose sketches agree in enough places."""
    for table, starts in whole_groups(batches, "cell"):
        items = table["item"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, PLACES)
        pairs = []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            own = sketches[start:end]
            pairs += [
                (start + a, start + b)
                for a, b in spanning_links(end - start, lambda i, rest: (own[rest] == own[i]).sum(axis=1) >= SKETCH_SHARE * PLACES)
            ]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_pydict({"item": pa.array(items[a]), "other": pa.array(items[b])})


def families(signed: DataFrame) -> DataFrame:
    """Returns item and family for all items that may be similar to another."""
    items = signed.where("n_shingles > 0").groupBy("item").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    members = items.select("item", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ITEMS)
    met = (
        members.join(shared, "bucket")
        .select("item", "bucket", F.explode(cells(F.pmod(F.xxhash64("item"), blocks), blocks)).alias("cell"))
        .select("item", F.xxhash64("bucket", "cell").alias("cell"))
        .join(items.select("item", "sketch"), "item")
    )
    links = met.repartition("cell").sortWithinPartitions("cell").mapInArrow(_alike, "item long, other long")
    return connected_components(links.distinct()).select(F.col("node").alias("item"), F.col("component").alias("family"))


def _linked(batches):
    """Links that join the documents of each cell whose full sets are similar."""
    for table, cuts in whole_groups(batches, "cell"):
        for begin, stop in zip(cuts[:-1], cuts[1:], strict=True):
            part = table.slice(begin, stop - begin).combine_chunks()
            shingles, starts = shingle_sets(part["text"].chunk(0))
            same = np.flatnonzero(_set_ids(shingles, starts) == part["item"].to_numpy())  # a repeated doc_id may bring other texts
            items, sizes = part["item"].to_numpy(), np.diff(starts)
            sketches = _sketches(signatures(shingles, starts))
            distinct, numbers = np.unique(shingles, return_inverse=True)
            held = np.zeros(len(distinct), bool)

            def similar(i: int, rest: np.ndarray) -> np.ndarray:
                at, others = same[i], same[rest]
                hit = (sketches[others] == sketches[at]).sum(axis=1) >= SKETCH_SHARE * PLACES
                close = others[hit]
                if len(close):
                    own = numbers[starts[at] : starts[at + 1]]
                    held[own] = True
                    common = np.array([np.count_nonzero(held[numbers[starts[k] : starts[k + 1]]]) for k in close])
                    held[own] = False
                    hit[hit] = 100 * common >= SIMILARITY * (sizes[at] + sizes[close] - common)
                return hit

            a, b = np.array(spanning_links(len(same), similar), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"item": pa.array(items[same[a]]), "other": pa.array(items[same[b]])})


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Returns doc_id, n_shingles, component_id and kept for every row of documents.

    component_id is the smallest doc_id that links lead to, kept tells whether it is the row's own.
    Needs doc_id and text; other columns are ignored.  Documents without words are linked with
    nothing, and so are those without doc_id, whose component_id is null.  Repeated rows stay
    repeated.  Items are told apart by 64-bit hashes of their words.
    """
    signed = sign_documents(documents).checkpoint()
    known = signed.where("n_shingles > 0 and doc_id is not null")
    first = known.groupBy("item").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    family = families(known).join(first, "item").checkpoint()
    sizes = family.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("item"), F.col("blocks"))
    placed = (
        family.join(sizes, "family")
        .select("item", F.col("first_id").alias("doc_id"), "family", F.explode(cells(block, F.col("blocks"))).alias("cell"))
        .select("item", "doc_id", F.xxhash64("family", "cell").alias("cell"))
    )
    texts = documents.select("doc_id", "text").join(placed, "doc_id")
    links = texts.repartition("cell").sortWithinPartitions("cell").mapInArrow(_linked, "item long, other long")
    groups = connected_components(links)
    smallest = groups.join(first, groups["node"] == first["item"]).groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(smallest, "component").select(F.col("node").alias("item"), "component_id")
    own = first.join(linked, "item", "left").select("item", F.coalesce("component_id", "first_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return signed.join(own, "item", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_first_of_group(documents: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; rows repeated in doc_id and text become one.

    Documents without doc_id all stay.
    """
    kept = group_near_duplicates(documents).where("kept and doc_id is not null").select("doc_id").distinct()
    chosen = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return chosen.unionByName(documents.where("doc_id is null"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
