"""Byte-level BPE encoder and decoder.

A piece of text that is itself a token is found by a minimal perfect hash of the vocabulary.  Any
other piece is merged from its bytes: a heap holds the possible merges by rank, and links between
neighbours let each merge take constant time.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from lakekit.llm.tokenizers import SPLIT_PATTERN, ByteVocabulary, PerWord, load_vocabulary, tokenizer_file, words_with_space

_ID_BITS = 20


class PerfectHash:
    """Minimal perfect hash: n keys fill n slots, placed bucket by bucket with one seed each."""

    def __init__(self, keys: list[bytes], bucket_size: int = 2):
        self.size, self.buckets = len(keys), max(1, len(keys) // bucket_size)
        self.seeds = [0] * self.buckets
        self.keys: list[bytes] = [b""] * self.size
        members: list[list[bytes]] = [[] for _ in range(self.buckets)]
        for key in keys:
            members[xxhash.xxh3_64_intdigest(key) % self.buckets].append(key)
        free = bytearray(b"\1" * self.size)
        order = sorted((b for b in range(self.buckets) if members[b]), key=lambda b: -len(members[b]))
        several = [b for b in order if len(members[b]) > 1]
        for bucket in several:
            digests = [xxhash.xxh3_64_intdigest(key) for key in members[bucket]]
            seed, slots = 0, []
            while len(set(slots)) < len(digests) or not all(free[s] for s in slots):
                seed += 1
                slots = [self._place(digest, seed) for digest in digests]
            self.seeds[bucket] = seed
            for slot, key in zip(slots, members[bucket], strict=True):
                free[slot], self.keys[slot] = 0, key
        left = (slot for slot in range(self.size) if free[slot])
        for bucket, slot in zip(order[len(several) :], left, strict=True):  # a lone key takes any slot, kept as -1 - slot
            self.seeds[bucket], self.keys[slot] = -1 - slot, members[bucket][0]

    def _place(self, digest: int, seed: int) -> int:
        mixed = (digest ^ seed * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 32) % self.size

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 if it is none of the keys."""
        digest = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[digest % self.buckets]
        slot = -1 - seed if seed < 0 else self._place(digest, seed)
        return slot if self.keys[slot] == key else -1


class BpeCodec:
    """Encodes text to token ids and decodes ids to bytes."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        self.whole = PerfectHash(list(vocabulary.ranks))
        self.ids_by_slot = [vocabulary.ranks[key] for key in self.whole.keys]

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("vocabulary", "whole", "ids_by_slot")}

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {i: token for token, i in self.vocabulary.ranks.items()}

    @cached_property
    def merges(self) -> dict[int, int]:
        """The token that two neighbouring tokens make, by both ids in one number."""
        ranks = self.vocabulary.ranks
        return {
            ranks[token[:cut]] << _ID_BITS | ranks[token[cut:]]: i
            for token, i in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }

    @cached_property
    def byte_ids(self) -> list[int]:
        return [self.vocabulary.ranks[bytes([b])] for b in range(256)]

    @cached_property
    def _split(self):
        return regex.compile(SPLIT_PATTERN).findall

    @cached_property
    def _pieces(self) -> PerWord:
        return PerWord(lambda piece: array("i", self.encode_piece(piece)).tobytes())

    @cached_property
    def _words(self) -> PerWord:
        return PerWord(lambda word: b"".join([self._pieces[piece] for piece in self._split(word)]))

    def merge_bytes(self, data: bytes) -> list[int]:
        """Merges a piece from its bytes, lowest rank first and leftmost among equals."""
        merged = self.merges.get
        ids = [self.byte_ids[b] for b in data]
        end, bits = len(ids), len(ids).bit_length()
        mask = (1 << bits) - 1
        heap = [
            rank << bits | i
            for i in range(end - 1)
            if (rank := merged(ids[i] << _ID_BITS | ids[i + 1])) is not None
        ]
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            top = heappop(heap)
            i, token = top & mask, top >> bits
            j = after[i]
            if j >= end or ids[i] < 0 or merged(ids[i] << _ID_BITS | ids[j]) != token:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j] = token, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := merged(token << _ID_BITS | ids[k])) is not None:
                    heappush(heap, rank << bits | i)
            h = before[i]
            if h >= 0 and (rank := merged(ids[h] << _ID_BITS | token)) is not None:
                heappush(heap, rank << bits | h)
        return [i for i in ids if i >= 0]

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8")
        slot = self.whole.slot(data)
        return [self.ids_by_slot[slot]] if slot >= 0 else self.merge_bytes(data)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written out in it are ordinary text."""
        words = words_with_space(text) if text else []
        return array("i", b"".join(map(self._words.__getitem__, words))).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_documents(documents: DataFrame, codec: BpeCodec) -> DataFrame:
    """Returns doc_id and ids (array<int>) for every row; a null text has no ids."""
    shared = documents.sparkSession.sparkContext.broadcast(codec)

    def encode(batches):
        for batch in batches:
            ids = [shared.value.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>")


def decode_documents(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Returns doc_id and content (binary) for rows of doc_id and ids; null ids decode to nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode(batches):
        for batch in batches:
            content = [shared.value.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(content, pa.binary())], ["doc_id", "content"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {doc_id}, content binary")


def digest_round_trip(documents: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encodes every text, decodes its ids and returns doc_id, n_tokens and digests of both.

    ids_sha256 is over the decimal ids joined by commas, decoded_sha256 over the decoded bytes.  A
    null text counts as empty.  Other columns are ignored and repeated rows stay repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(codec)

    def digest(batches):
        codec = shared.value
        decimal = {i: b"%d" % i for i in codec.tokens}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                joined = b",".join(map(decimal.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            counts, encoded, decoded = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(counts, np.int64)), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {doc_id}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_bpe_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every document with the vocabulary for many languages."""
    codec = BpeCodec(load_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)))
    return digest_round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), codec)
