"""Language identification by n-gram filters that hold all languages at once.

An n-gram belongs to a language if it makes up at least a given share of the n-grams of the texts
known to be in it.  All languages share one bit-sliced Bloom filter: every cell holds a bit for each
language, and the bits left after combining the cells of an n-gram with AND name all languages that
contain it.  The bits are counted per language over a whole text, each count is corrected for the
filter's false positives, and the highest decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.word_hashes import mix

#: Characters in an n-gram.
ORDER = 4
#: Least share of a language's n-grams at which one belongs to it, so that a language has at most 1 / SHARE.
SHARE = 5e-5
#: Cells read for an n-gram, and cells for each n-gram of the largest language.
HASHES, CELLS_PER_GRAM = 4, 8
#: Texts are read in pieces of about this many characters, which bounds memory for very long ones.
PIECE_CHARS = 1 << 20
#: The answer for texts without letters.
UNDETERMINED = "und"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def only_letters(text: Column) -> Column:
    """The words of a text in lower case with one space between them; all but letters separates words."""
    return F.trim(F.lower(F.regexp_replace(text, r"\P{L}+", " ")))


def _hashed(parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) - ORDER + 1
    first = np.cumsum(sizes + ORDER - 1) - (sizes + ORDER - 1)
    at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    codes = points[at]
    for i in range(1, ORDER):
        codes = codes * _FACTOR + points[at + i]
    return np.repeat(np.array(owners), sizes), mix(codes)


def text_grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of texts in the list with the hashes of their n-grams, in pieces of bounded size.

    Texts are padded with spaces, so that any letter gives an n-gram; null and empty ones have none.
    """
    parts: list[str] = []
    owners: list[int] = []
    size = 0
    for owner, text in enumerate(texts):
        padded = f" {text}".ljust(ORDER - 1) + " " if text else ""
        for start in range(0, len(padded) - ORDER + 1, PIECE_CHARS):
            parts.append(padded[start : start + PIECE_CHARS + ORDER - 1])
            owners.append(owner)
            size += len(parts[-1])
            if size >= PIECE_CHARS:
                yield _hashed(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _hashed(parts, owners)


@dataclass
class LanguageFilters:
    """Names of the languages, and for every cell of the filter a bit for each language."""

    names: list[str]
    cells: np.ndarray

    @classmethod
    def build(cls, names: list[str], language: np.ndarray, grams: np.ndarray) -> LanguageFilters:
        """A filter from pairs of a language's place in names and the hash of an n-gram it contains."""
        largest = int(np.bincount(language, minlength=1).max())
        found = cls(names, np.zeros((1 << (CELLS_PER_GRAM * largest).bit_length(), -(-len(names) // 8)), np.uint8))
        for cell in found._places(grams):
            np.bitwise_or.at(found.cells, (cell, language // 8), np.left_shift(1, language % 8).astype(np.uint8))
        return found

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        step = (grams >> np.uint64(32)) | np.uint64(1)
        for i in range(HASHES):
            yield ((grams + np.uint64(i) * step) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def false_positives(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that the filter takes for its own."""
        filled = np.unpackbits(self.cells, axis=1, bitorder="little").mean(axis=0)[: len(self.names)]
        return filled**HASHES

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """For each text (rows) and language (columns), the share of the text's n-grams that the language contains."""
        hits, total = np.zeros((len(texts), self.cells.shape[1] * 8)), np.zeros(len(texts))
        for owner, grams in text_grams(texts):
            masks = None
            for cell in self._places(grams):
                masks = self.cells[cell] if masks is None else masks & self.cells[cell]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            hits[owner[starts]] += np.add.reduceat(np.unpackbits(masks, axis=1, bitorder="little"), starts, axis=0, dtype=np.int64)
            total += np.bincount(owner, minlength=len(texts))
        wrong = self.false_positives()
        found = hits[:, : len(self.names)] / np.maximum(total, 1)[:, None]
        return np.clip((found - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)


def learn_languages(examples: DataFrame) -> LanguageFilters:
    """Filters from texts with their languages, in columns text and lang.

    Rows without a text or language are left out.  Counts cover all others.  What reaches the driver
    is bounded by the number of languages: at most 1 / SHARE n-grams of each.
    """

    def count(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                known = part["lang"].dictionary_encode()
                lang_of = known.indices.to_numpy()
                for owner, grams in text_grams(part["letters"].to_pylist()):
                    for lang in np.unique(lang_of[owner]):
                        distinct, n = np.unique(grams[lang_of[owner] == lang], return_counts=True)
                        yield pa.RecordBatch.from_pydict({
                            "lang": pa.array([known.dictionary[int(lang)].as_py()] * len(distinct), pa.string()),
                            "gram": pa.array(distinct.view(np.int64)), "n": pa.array(n.astype(np.int64)),
                        })

    rows = examples.where("text is not null and lang is not null").select("lang", only_letters(F.col("text")).alias("letters"))
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    names = sorted(totals)
    if not names:
        return LanguageFilters([], np.zeros((1, 0), np.uint8))
    least = F.create_map(*[F.lit(x) for name in names for x in (name, SHARE * totals[name])])
    place = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)])
    held = counts.where(F.col("n") >= least[F.col("lang")]).select(place[F.col("lang")].alias("place"), "gram").toArrow()
    return LanguageFilters.build(names, held["place"].to_numpy().astype(np.int64), held["gram"].to_numpy().view(np.uint64))


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Adds lang_pred and score to every row; only the column text is looked at.

    score is the corrected share of the text's n-grams that the language contains, from 0 to 1.
    Equal scores go to the name that comes first.  A text that is null or has no letter is ``und``
    with score 0, as are all texts if no language was learned.  Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]

    def identify(batches):
        names = shared.value.names
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part["_letters"].to_pylist()
                best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if names:
                    found = shared.value.shares(texts)
                    score = found.max(axis=1)
                    best = [names[i] if text else UNDETERMINED for i, text in zip(found.argmax(axis=1), texts, strict=True)]
                columns = [part[c] for c in kept] + [pa.array(best, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    schema = documents.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return documents.select(*kept, only_letters(F.col("text")).alias("_letters")).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; held_out tells which were not learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    filters = learn_languages(documents.where(~held_out).select("text", "lang"))
    found = identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), filters)
    return found.select("doc_id", "held_out", "lang_pred", "score")
