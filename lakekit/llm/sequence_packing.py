"""Packs tokenised documents into training sequences by vector best-fit.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths).  Pieces are placed longest first.  A piece goes to the open sequence that it fits
under every capacity and whose remaining capacities it leaves smallest, as a weighted norm; if it
fits none, it opens a new one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.tokenizers import ByteVocabulary, load_vocabulary, tokenizer_file

SEQUENCE_TOKENS = 2048
#: Pieces packed together at a time in one task.
RUN_PIECES = 50_000


@dataclass(frozen=True)
class Capacities:
    """Limits of one sequence, and the weight of each in the choice among sequences.

    The defaults for documents and attention cost leave the number of sequences to the tokens alone.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def best_fit(lengths: np.ndarray, limits: Capacities = Capacities()) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece may be longer than a sequence."""
    full = np.array([limits.tokens, limits.documents, limits.attention], float)
    scale = np.array(limits.weights) / full**2
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = int(lengths[order[-1]]) if len(order) else 0
    free = np.zeros((3, 1024))  # what the open sequences have left, by capacity
    number = np.zeros(1024, np.int64)
    n_open = made = 0
    for i in order:
        size = int(lengths[i])
        need = np.array([size, 1, size * size], float)
        if (need > full).any():
            raise ValueError(f"a piece of {size} tokens exceeds the capacities of a sequence")
        left = free[:, :n_open] - need[:, None]
        fits = np.flatnonzero(left.min(axis=0) >= 0) if n_open else []
        if len(fits):
            at = fits[np.argmin(scale @ left[:, fits] ** 2)]
        else:
            if n_open == free.shape[1]:
                free, number = np.hstack([free, np.zeros_like(free)]), np.concatenate([number, np.zeros_like(number)])
            at, n_open = n_open, n_open + 1
            free[:, at], number[at] = full, made
            made += 1
        sequence[i], offset[i] = number[at], limits.tokens - free[0, at]
        free[:, at] -= need
        if free[0, at] < least or free[1, at] < 1:  # nothing fits any more: the last open one takes its place
            n_open -= 1
            free[:, at], number[at] = free[:, n_open], number[n_open]
    return sequence, offset


def tokenize_pieces(documents: DataFrame, vocabulary: ByteVocabulary, tokens: int = SEQUENCE_TOKENS, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids and then end_id, cut only if longer than a sequence.

    Returns doc_id, piece (from 0), start (the document's ids before it), length, ids_crc32 and, if
    asked for, ids.  All pieces but the first are full.  A null text is empty: one piece of end_id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches):
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch["text"]):
                data = memoryview(shared.value.encode(text.as_py() or "") + end)
                total = len(data) // 4
                first = total - (total - 1) // tokens * tokens
                starts = [0, *range(first, total, tokens)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    part = data[4 * start : 4 * stop]
                    rows.append((row, piece, start, stop - start, zlib.crc32(part)))
                    if keep_ids:
                        parts.append(np.frombuffer(part, np.int32))
            row, piece, start, length, crc = zip(*rows, strict=True) if rows else ([],) * 5
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(row, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
            if keep_ids:
                columns["ids"] = pa.array(parts, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, limits: Capacities = Capacities()) -> DataFrame:
    """Adds sequence_id and offset to rows that have a length.

    Rows are dealt evenly over tasks and packed in runs of RUN_PIECES, so memory is bounded and each
    run leaves at most a few sequences unfilled.
    """

    def place(tables):
        made = 0

        def packed(batches):
            nonlocal made
            table = pa.Table.from_batches(batches)
            sequence, offset = best_fit(table["length"].to_numpy(), limits)
            ids = (TaskContext.get().partitionId() << 40) + made + sequence
            made += int(sequence.max(initial=-1)) + 1
            table = table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))
            return table.to_batches()

        waiting: list[pa.RecordBatch] = []
        for batch in tables:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= RUN_PIECES:
                yield from packed(waiting)
                waiting = []
        if waiting:
            yield from packed(waiting)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(F.xxhash64("doc_id", "piece"))
    return dealt.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, vocabulary: ByteVocabulary, limits: Capacities = Capacities()) -> DataFrame:
    """Token pieces of all documents with their places in training sequences.

    One row per piece; other columns than doc_id and text are ignored.  Repeated rows are packed as
    often as they occur, and an empty table gives no sequences.
    """
    return pack(tokenize_pieces(documents, vocabulary, limits.tokens), limits)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents into sequences of SEQUENCE_TOKENS."""
    vocabulary = load_vocabulary(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
