"""Ranked lexical search: the best documents for each of many query texts.

A query's terms are worked off one at a time, the rarest first.  Each adds its part to the scores of
the documents that hold it, which are kept in accumulators.  Once the terms still to come can't lift
a new document to the k-th best score reached so far, no accumulators are added; those that exist
still get all their parts, so that the best scores are exact.

Documents stay where they are: every task scores its own in blocks and hands on only the best of each
query.  Queries are taken in passes of bounded size, each of which reads the documents twice, once to
count terms and once to score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.word_hashes import word_hashes

BEST = 50
#: Pairs of a query and a term in one pass, which bounds what is broadcast.
PASS_TERMS = 2_000_000
#: Bytes of text read at once, and pairs of a term and a document scored at once.
PIECE_BYTES, BLOCK_POSTINGS = 4 << 20, 1 << 21
#: Terms consist of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATES = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Stands for a missing doc_id, which comes last among equal scores.
_NO_ID = np.iinfo(np.int64).max


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the terms of each text in order, with A-Z in lower case, and where each text's start, with the end."""
    terms, starts = word_hashes(texts, _SEPARATES)
    return terms.view(np.int64), starts


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, cut so that the texts of a piece have about PIECE_BYTES or are one text."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + PIECE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Queries:
    """Query ids with the places of their terms, rarest first, in the sorted array of all terms."""

    ids: pa.Array
    terms: np.ndarray
    places: list[np.ndarray]
    weights: np.ndarray | None = None
    #: Documents with a term, and terms of all documents.
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, pairs: pa.Table) -> Queries:
        """Queries from distinct pairs of query_id and term."""
        ids = pairs["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        terms, place = np.unique(pairs["term"].to_numpy(), return_inverse=True)
        order = np.argsort(ids.indices.to_numpy(), kind="stable")
        cuts = np.cumsum(np.bincount(ids.indices.to_numpy(), minlength=len(ids.dictionary)))[:-1]
        return cls(ids.dictionary, terms, np.split(place[order], cuts))

    def weigh(self, holding: np.ndarray, documents: int, length: int) -> None:
        """Sets the weight of each term by the number of documents that hold it, and puts each query's rarest first."""
        self.documents, self.length = documents, length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        self.places = [places[np.argsort(holding[places], kind="stable")] for places in self.places]

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Place of the term, text and occurrences for every query term in a text, and the number of terms of each text."""
        found, starts = text_terms(texts)
        place = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        hit = self.terms[place] == found
        text = np.repeat(np.arange(len(texts)), np.diff(starts))[hit]
        pairs, times = np.unique(place[hit] * len(texts) + text, return_counts=True)
        return pairs // len(texts), pairs % len(texts), times, np.diff(starts)


class BestDocuments:
    """The best documents seen so far for each query, with their scores."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.best = queries, best
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.places]

    def add(self, ids: np.ndarray, terms: np.ndarray, texts: np.ndarray, gains: np.ndarray) -> None:
        """Scores a block: what each term adds to the scores of the texts that hold it, sorted by term."""
        starts = np.searchsorted(terms, np.arange(len(self.queries.terms) + 1))
        highest = np.zeros(len(self.queries.terms), np.int64)
        np.maximum.at(highest, terms, gains)
        scores = np.zeros(len(ids), np.int64)
        for number, places in enumerate(self.queries.places):
            places = places[highest[places] > 0]
            if not len(places):
                continue
            known_ids, known_scores = self.found[number]
            floor = known_scores[-1] if len(known_scores) == self.best else 0
            to_come = np.cumsum(highest[places][::-1])[::-1]
            held = None  # documents with accumulators, once no more are added
            for place, rest in zip(places, to_come, strict=True):
                own, gain = texts[starts[place] : starts[place + 1]], gains[starts[place] : starts[place + 1]]
                if held is None and rest < self._reached(scores, floor):
                    held = np.flatnonzero(scores)
                if held is None:
                    scores[own] += gain
                elif len(held):
                    at = np.minimum(np.searchsorted(own, held), len(own) - 1)
                    scores[held] += np.where(own[at] == held, gain[at], 0)
            held = np.flatnonzero(scores >= max(floor, 1))
            every_id, every_score = np.concatenate([known_ids, ids[held]]), np.concatenate([known_scores, scores[held]])
            first = np.lexsort([every_id, -every_score])[: self.best]
            self.found[number] = every_id[first], every_score[first]
            scores[:] = 0

    def _reached(self, scores: np.ndarray, floor: int) -> int:
        """The k-th best score so far, here or in earlier blocks."""
        return max(floor, np.partition(scores, -self.best)[-self.best]) if len(scores) >= self.best else floor


def _count_terms(documents: DataFrame, queries: Queries) -> Queries:
    """Weighs the queries by the documents that hold each term, counted over all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def count(batches):
        holding, total, length = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in batches:
            for piece in _pieces(batch):
                terms, _, _, sizes = shared.value.postings(piece["text"])
                holding += np.bincount(terms, minlength=len(holding))
                total, length = total + int((sizes > 0).sum()), length + int(sizes.sum())
        places = np.append(np.flatnonzero(holding), [-1, -2])
        yield pa.RecordBatch.from_pydict({"place": pa.array(places), "n": pa.array(np.append(holding[places[:-2]], [total, length]))})

    counts = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(counts["place"].to_pylist(), counts["n"].to_pylist(), strict=True))  # at most one row for each query term
    queries.weigh(np.array([counts.get(i, 0) for i in range(len(queries.terms))], np.int64), counts.get(-1, 0), counts.get(-2, 0))
    return queries


def _search_pass(documents: DataFrame, queries: Queries, best: int, schema: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(_count_terms(documents, queries))

    def score(batches):
        queries = shared.value
        found = BestDocuments(queries, best)
        block: list[tuple] = []

        def flush() -> None:
            ids, terms, texts, gains = (np.concatenate(parts) for parts in zip(*block, strict=True))
            order = np.lexsort([texts, terms])
            found.add(ids, terms[order], texts[order], gains[order])
            block.clear()

        before = postings = 0
        for batch in batches:
            for piece in _pieces(batch):
                terms, texts, times, sizes = queries.postings(piece["text"])
                length = [50 + 50 * n * queries.documents // max(queries.length, 1) for n in sizes.tolist()]
                gains = queries.weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.array(length, np.int64)[texts]))
                ids = piece["doc_id"].cast(pa.int64()).fill_null(_NO_ID).to_numpy()
                block.append((ids, terms, texts + before, gains))
                before, postings = before + len(ids), postings + len(terms)
                if postings >= BLOCK_POSTINGS:
                    flush()
                    before = postings = 0
        if block:
            flush()
        for number, (ids, scores) in enumerate(found.found):
            if len(ids):
                yield pa.RecordBatch.from_pydict({
                    "query_id": queries.ids.take(pa.array([number] * len(ids))),
                    "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": pa.array(scores),
                })

    return documents.select("doc_id", "text").mapInArrow(score, schema)


def search(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """Returns query_id, rank, doc_id and score of the best documents for each query, from rank 1.

    documents: an integer doc_id and text; queries: query_id and text.  A term's part of the score grows
    with its occurrences in the document and falls with the document's length and with the documents
    that hold the term (see the weights in the code); a repeated query term counts once.  Only scores
    above 0 are returned, equal ones by doc_id, a missing one last.  Null texts hold no term.  Queries
    with the same id are one query with the terms of all their texts; a repeated document is found as
    often as it occurs.  Other columns are ignored.
    """
    spark = documents.sparkSession
    id_type = queries.schema["query_id"].dataType.simpleString()

    def terms(batches):
        for batch in batches:
            found, starts = text_terms(batch["text"])
            own = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            yield pa.RecordBatch.from_pydict({"query_id": batch["query_id"].take(pa.array(own)), "term": pa.array(found)})

    pairs = queries.select("query_id", "text").mapInArrow(terms, f"query_id {id_type}, term long").distinct().checkpoint()
    passes = -(-pairs.count() // PASS_TERMS)
    schema = f"query_id {id_type}, doc_id long, score long"
    found = [spark.createDataFrame([], schema)]
    for number in range(passes):
        part = pairs.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number).toArrow()
        if part.num_rows:
            found.append(_search_pass(documents, Queries.of(part), best, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to find test passages in training texts."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select(F.col("item_id").alias("query_id"), "text")
    found = search(spark.read.parquet(f"{tables_dir}/documents.parquet"), items)
    return found.withColumnRenamed("query_id", "item_id")
