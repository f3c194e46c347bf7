"""Scores documents by a language model that mixes hashed-context bit predictors.

A text is read as its words in lower case, each with the space after it, and an end.  Every bit of a
byte is predicted from six contexts: none, the one to four bytes before it, whatever words they lie
in, and the whole word so far.  Each context keeps how often its bit was 1, in a hashed slot.  A
logistic mixer combines the predictions; its weights are chosen by how much each context and the
longest one have seen, are learned online, and an adaptive map refines the result.

Only the first three bytes of a word have contexts that reach back over its beginning, and they reach
three bytes beyond the space.  So a text falls into two kinds of pieces, which are counted and scored
once for all places where they stand: junctions (the end of what precedes, a space and how the next
word begins) and words from their fourth byte on.  Together they score every byte of the text in order.

Counts cover all training documents, and so do the mixer's few hundred weights: every task learns
them online from all of its pieces, as often as they occur and each predicted as if it had been seen
once less, and their average over the tasks is where the next pass starts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable
from copy import copy
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.word_hashes import mix
from lakekit.session import new_run_dir

#: The end of a text, as a word; no other word holds white space.
END = b"\n"
#: What stands before the first word of a text, and the bytes on either side of the space in a junction.
START, REACH = b"\n\n\n", 3
#: Documents are held out where crc32 of doc_id modulo FOLDS is 0.
FOLDS = 10
SMOOTHING = 0.1
#: Slots of the contexts of fixed length, and as many more of those that hold a word from its start.
SLOTS = 1 << 22
BLOCK = 1 << 16
CONTEXTS = 6
#: Words of average frequency that make up one online step of the mixer, the least steps of a task,
#: which reads few words several times, and passes over all words.
LEARNED_WORDS, LEARNING_STEPS, PASSES = 500, 120, 2
#: Words that are looked up where documents are read; all others are joined.
FREQUENT_WORDS = 1 << 18
#: Distinct words that one task counts before it passes them on, and that it scores at a time.
HELD_WORDS, SCORED_WORDS = 500_000, 2_000
#: Documents whose words are held to gather their junctions and to look them up.
JOINED_TEXTS = 200
#: Places for the scores of frequent junctions, and how many are looked up; others are scored where documents are read.
KNOWN_PLACES, KNOWN_JUNCTIONS = 1 << 20, 1 << 19
_SCALE = 12
#: What a context has seen, in LEVELS steps; odd ones are for contexts whose bit was always the same.
LEVELS = 16
_LEVEL = 2 * np.minimum(np.concatenate([[0], np.log2(np.arange(1, 256)) + 1]), LEVELS // 2 - 1).astype(np.int64)
_ALWAYS = (np.log((np.arange(256) + 0.4) / 0.4) - 1 / _SCALE).astype(np.float32)
_NODE = np.uint64(0x2545F4914F6CDD1D)
_CONTEXT_CELLS = np.arange(CONTEXTS)[:, None] * LEVELS**2


def _levels(odds: np.ndarray, seen: np.ndarray) -> np.ndarray:
    return _LEVEL[seen] + (np.abs(odds) >= _ALWAYS[seen])


def _state_tables() -> tuple[np.ndarray, ...]:
    """Log odds and level of a slot by its state, and the same before its last occurrence, by that bit and state."""
    seen, stored = (a.ravel() for a in np.broadcast_arrays(np.arange(256)[:, None], np.arange(256).astype(np.uint8).view(np.int8)))
    odds = (stored / _SCALE).astype(np.float32)
    few = (seen > 0) & (seen < 255)
    ones = np.rint((seen + 0.8) / (1 + np.exp(-odds)) - 0.4)
    before = np.concatenate([
        np.where(few, np.log((np.maximum(ones - bit, 0) + 0.4) / (np.maximum(seen - ones - 1 + bit, 0) + 0.4)), odds) for bit in (0, 1)
    ]).astype(np.float32)
    return odds, _levels(odds, seen), before, _levels(before, np.tile(seen - few, 2))


_NOW, _LEVELS_NOW, _BEFORE, _LEVELS_BEFORE = _state_tables()


def _junctions(texts: list[list[bytes]]) -> np.ndarray:
    """A number for the junction before each word of all texts: three bytes before the space and the word's first three."""
    data = np.frombuffer(b"".join([START + b" " + b" ".join(words) + b" " for words in texts]) + b" ", np.uint8)
    at = np.flatnonzero(data[:-2] == 32) + 1
    at = at[(data[at] != END[0]) | (data[at + 1] != END[0])]  # START is no word
    found = np.zeros(len(at), np.int64)
    for step in (-4, -3, -2, 0, 1):
        found = found << 8 | data[at + step]
    return found << 8 | np.where(data[at + 1] == 32, 0, data[at + 2])


def _junction_pieces(numbers: np.ndarray) -> pa.Array:
    """The bytes of junctions, without the space after a short word."""
    data = np.full((len(numbers), 2 * REACH + 1), 32, np.uint8)
    data[:, [0, 1, 2, 4, 5, 6]] = numbers.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 2:]
    sizes = np.where(data[:, 5] == 32, 5, np.where(data[:, 6] == 32, 6, 7))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    own = data[np.arange(7) < sizes[:, None]]
    return pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(own)])


def _known_places(numbers: np.ndarray) -> np.ndarray:
    return (mix(numbers.view(np.uint64)) % np.uint64(KNOWN_PLACES)).astype(np.int64)


def _look_up_junctions(texts: list[list[bytes]], known: np.ndarray, known_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed scores of the known junctions of each text, then the numbers of all others and the texts they stand in."""
    numbers, text = _junctions(texts), np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    places = _known_places(numbers)
    hit = known.take(places) == numbers
    return np.bincount(text[hit], known_scores.take(places[hit]), len(texts)).astype(np.float64), numbers[~hit], text[~hit]


def _context_slots(pieces: list[bytes], whole: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of pieces with the spaces after them, a hash of each of their contexts, and the place of each byte's piece.

    Unless ``whole``, only the bytes that a piece stands for: what follows the space of a junction, and the rest of a word.
    """
    data = np.frombuffer(b" ".join(pieces) + b" ", np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    starts = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(data)) - starts[word]
    begins = np.fromiter([REACH + 1 if p[REACH : REACH + 1] == b" " else 0 for p in pieces], np.int64, len(pieces))
    hashes, before = np.zeros((CONTEXTS, len(data)), np.uint64), np.zeros(len(data), np.uint64)
    for back in range(1, CONTEXTS - 1):
        byte = np.zeros(len(data), np.uint64)
        byte[back:] = data[:-back]
        before = before << np.uint64(8) | np.where(place >= back, byte, np.where(place == back - 1, np.uint64(32), np.uint64(0)))
        hashes[back] = before + np.uint64(back << 56)
    power = np.cumprod(np.full(int(sizes.max()), np.uint64(0x9E3779B97F4A7C15)))
    inside = np.maximum(place - begins[word], 0)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * power[inside])])
    hashes[-1] = sums[:-1] - sums[starts + begins][word] + np.uint64(CONTEXTS << 56)
    if not whole:
        own = np.where(begins[word] > 0, (place > REACH) & (place <= 2 * REACH), place >= REACH)
        data, hashes, word = data[own], hashes[:, own], word[own]
    return data, mix(hashes), word


def _bits(data: np.ndarray, hashes: np.ndarray):
    """For each of the eight bits of all bytes: the slots of its contexts, and the bit.

    The 15 slots that half a byte can reach in a context lie side by side.
    """
    for half in (0, 4):
        above = (data >> np.uint8(4) | np.uint8(16) if half else np.zeros(len(data), np.uint8)).astype(np.uint64)
        line = ((hashes + above * _NODE) >> np.uint64(42)).astype(np.int64)
        line[-1] += SLOTS
        own = (data >> np.uint8(4 - half) & np.uint8(15) | np.uint8(16)).astype(np.int64)
        for k in range(4):
            yield line ^ (own >> (4 - k)), (own >> (3 - k) & 1).astype(bool)


def _count_bits(least: int):
    """Counts of all slots over the pieces of one task, in blocks; whole words only from ``least`` occurrences."""

    def count(batches):
        counts = np.zeros(4 * SLOTS)  # of bits 0 and 1, for each slot
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_WORDS):
                part = batch.slice(at, SCORED_WORDS)
                pieces = part["word"].to_pylist()
                data, hashes, word = _context_slots(pieces, whole=False)
                n = part["n"].to_numpy().astype(np.float64)[word]
                often = (n >= least) | np.array([p[REACH : REACH + 1] == b" " for p in pieces], bool)[word]
                for slots, bit in _bits(data, hashes):
                    slots = 2 * slots + bit
                    np.add.at(counts, slots[:-1].ravel(), np.tile(n, CONTEXTS - 1))
                    np.add.at(counts, slots[-1][often], n[often])
        for block in range(0, 2 * SLOTS, BLOCK):
            own = counts[2 * block : 2 * (block + BLOCK)].reshape(BLOCK, 2)
            if own.any():
                both = np.stack([own.sum(axis=1), own[:, 1]]).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "counts": pa.array([both.tobytes()])})

    return count


def _add_blocks(batches):
    """Sums the counts of each block and turns them into log odds and confidence, a byte each."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.float32).reshape(2, BLOCK).astype(np.float64)
    for block, (seen, ones) in total.items():
        odds = np.clip(np.rint(_SCALE * np.log((ones + 0.4) / (seen - ones + 0.4))), -127, 127).astype(np.int8)
        state = odds.tobytes() + np.minimum(seen, 255).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "state": pa.array([state])})


class MixingModel:
    """Slots of all contexts, the mixer's weights and the map that refines its result."""

    def __init__(self, blocks: Iterable[tuple[int, bytes | pa.Buffer]]):
        self.states = np.zeros(2 * SLOTS, "<u2")  # two bytes that lie together: odds and seen
        for block, state in blocks:
            own = np.frombuffer(state, np.uint8).reshape(2, BLOCK)
            self.odds[block : block + BLOCK], self.seen[block : block + BLOCK] = own[0].view(np.int8), own[1]
        self.weights = np.full((CONTEXTS, LEVELS, LEVELS), 0.3, np.float32)
        self.weights[:, :, :2] = 0
        centres = 1 / (1 + np.exp(-(np.arange(65) - 32) / 4))
        self.refined = np.tile(centres, (LEVELS, 1)).astype(np.float32)

    @property
    def odds(self) -> np.ndarray:
        return self.states.view(np.int8)[::2]

    @property
    def seen(self) -> np.ndarray:
        return self.states.view(np.uint8)[1::2]

    def _mix(self, odds: np.ndarray, seen: np.ndarray | None = None, levels: np.ndarray | None = None):
        """Probability that each bit is 1, before and after refinement, with the cells that it came from.

        Takes how often each context was seen, or its level if that is known.
        """
        levels = _levels(odds, seen) if levels is None else levels
        gate = levels[-1]
        cells = levels + (gate * LEVELS + _CONTEXT_CELLS)
        total = (self.weights.ravel().take(cells) * odds).sum(axis=0)
        p = 1 / (1 + np.exp(-np.clip(total, -15, 15)))
        step = gate * 65 + np.clip(np.rint(total * 4), -32, 32).astype(np.int64) + 32
        return p, (p + self.refined.ravel().take(step)) / 2, cells, step

    def learn(self, words: list[bytes], counts: np.ndarray, rate: float = 0.02) -> None:
        """One online step over some words, leaving one occurrence of each out of the slots."""
        data, hashes, word = _context_slots(words, whole=False)
        if not len(data):
            return
        weight = counts[word]
        mean = weight.mean()
        for slots, bit in _bits(data, hashes):
            state = self.states.take(slots) + (bit.astype(np.int64) << 16)
            odds = _BEFORE.take(state)
            p, _, cells, step = self._mix(odds, levels=_LEVELS_BEFORE.take(state))
            error = (bit - p) * weight
            size = self.weights.size
            gain = np.bincount(cells.ravel(), (error * odds).ravel(), size)
            used = np.bincount(cells.ravel(), (weight * odds * odds).ravel(), size) + mean * 10
            self.weights += (rate * 10 * gain / used).astype(np.float32).reshape(self.weights.shape)
            hits, total = np.bincount(step, bit * weight, LEVELS * 65), np.bincount(step, weight, LEVELS * 65)
            share = total / (total + 200 * mean)
            refined = self.refined.ravel()
            refined += (share * (hits / np.maximum(total, 1e-9) - refined)).astype(np.float32)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of the bytes that each piece stands for."""
        data, hashes, word = _context_slots(words, whole=False)
        found = np.zeros(len(data))
        for slots, bit in _bits(data, hashes):
            state = self.states.take(slots).astype(np.int64)
            _, p, _, _ = self._mix(_NOW.take(state), levels=_LEVELS_NOW.take(state))
            found += np.log10(np.clip(np.where(bit, p, 1 - p), 1e-6, 1))
        return np.bincount(word, found, len(words)).astype(np.float64)  # without bytes, it counts in integers

    def junctions_log10(self, numbers: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Log10 probability of the first bytes of some words, summed for each text; text: where each word stands."""
        found = np.zeros(texts)
        order = np.argsort(numbers)
        numbers, text = numbers[order], text[order]
        first = np.flatnonzero(np.diff(numbers, prepend=-1))
        for at in range(0, len(first), SCORED_WORDS):
            own = np.append(first[at : at + SCORED_WORDS + 1], len(numbers))[: SCORED_WORDS + 1]
            scores = self.log10(_junction_pieces(numbers[own[:-1]]).to_pylist())
            found += np.bincount(text[own[0] : own[-1]], np.repeat(scores, np.diff(own)), texts)
        return found


class FrequentWords:
    """Words that are looked up, with their scores.

    They are collected and sent as columns; only the processes that look words up make a dict of them.
    """

    def __init__(self, scored: pa.Table):
        self.words = scored["word"].combine_chunks()
        self.base, self.score = scored["base"].to_numpy(), scored["score"].to_numpy()

    @cached_property
    def places(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words.to_pylist())}


def _words(data: bytes | None) -> list[bytes]:
    return [*(data or b"").lower().split(), END]


def _held_out(doc_id) -> bool:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == 0


def _count_words(batches):
    """Occurrences of words and junctions in the training documents of one task; words of others count 0."""
    counts: Counter[bytes] = Counter()

    def rows():
        words = list(counts)
        for at in range(0, len(words), 1 << 16):
            part = words[at : at + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"word": pa.array(part, pa.binary()), "n": pa.array([counts[w] for w in part], pa.int64())})
        counts.clear()

    def joined(numbers):
        numbers, n = np.unique(np.concatenate(numbers), return_counts=True)
        return pa.RecordBatch.from_pydict({"word": _junction_pieces(numbers), "n": pa.array(n, pa.int64())})

    texts, numbers = [], []
    for batch in batches:
        for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["data"], strict=True):
            words = _words(data.as_py())
            if _held_out(doc_id):
                counts.update(dict.fromkeys(words, 0))
            else:
                counts.update(words)
                texts.append(words)
                if len(texts) == JOINED_TEXTS:
                    numbers.append(_junctions(texts))
                    texts = []
            if len(counts) > HELD_WORDS:
                yield from rows()
        yield joined([*numbers, _junctions(texts)])
        texts, numbers = [], []
    yield from rows()


def _least_count(levels: dict[int, int], words: int) -> int:
    """The least number of occurrences, a power of 2, that at most so many words have; levels: words by log2."""
    level, total = max(levels, default=0) + 1, 0
    while level > 0 and total + levels.get(level - 1, 0) <= words:
        level -= 1
        total += levels.get(level, 0)
    return 1 << level


def learning_steps(counts: np.ndarray, size: float):
    """Deals all occurrences of some words out to steps of equal size: places of the words, and occurrences of each."""
    order = np.argsort(-counts, kind="stable")
    ends = np.cumsum(counts[order]).astype(np.float64)
    starts = ends - counts[order]
    edges = np.linspace(0, ends[-1], max(1, round(ends[-1] / size)) + 1)
    for step in np.random.default_rng(1).permutation(len(edges) - 1):
        low, high = edges[step], edges[step + 1]
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")
        yield order[first:last], np.minimum(ends[first:last], high) - np.maximum(starts[first:last], low)


def _learn(shared, weights: np.ndarray, refined: np.ndarray, size: float):
    """The mixer as one task learns it from all of its words, and how many occurrences they have."""

    def learn(batches):
        model = copy(shared.value)
        model.weights, model.refined = weights.copy(), refined.copy()
        total, done, first = 0, 0, []
        for batch in batches:
            if not batch.num_rows:
                continue
            words, counts = batch["word"].to_pylist(), batch["n"].to_numpy()
            total += int(counts.sum())
            for places, times in learning_steps(counts, size):
                step = [words[i] for i in places], times
                model.learn(*step)
                done += 1
                if done < LEARNING_STEPS:
                    first.append(step)
        if total:
            for k in range(LEARNING_STEPS - done):
                model.learn(*first[k % len(first)])
            yield pa.RecordBatch.from_pydict({"n": pa.array([float(total)]), "weights": pa.array([model.weights.tobytes()]), "refined": pa.array([model.refined.tobytes()])})

    return learn


def train(words: DataFrame, levels: dict[int, int]) -> MixingModel:
    """Fits a model to a table of distinct words and junctions and their occurrences n; levels: see ``_least_count``."""
    spark, seen = words.sparkSession, words.where("n > 0")
    least = _least_count(levels, SLOTS // 16)
    blocks = seen.mapInArrow(_count_bits(least), "block long, counts binary").repartition("block").mapInArrow(_add_blocks, "block long, state binary")
    found = blocks.toArrow()
    model = MixingModel((block, state.as_buffer()) for block, state in zip(found["block"].to_pylist(), found["state"], strict=True))
    del found
    mean = seen.agg(F.avg("n")).first()[0]
    shared = spark.sparkContext.broadcast(model)
    for _ in range(PASSES if mean else 0):
        learned = seen.mapInArrow(_learn(shared, model.weights, model.refined, mean * LEARNED_WORDS), "n double, weights binary, refined binary").collect()
        share = np.array([r["n"] for r in learned]) / sum(r["n"] for r in learned)
        model.weights, model.refined = (
            np.tensordot(share, [np.frombuffer(r[name], np.float32) for r in learned], 1).astype(np.float32).reshape(old.shape)
            for name, old in (("weights", model.weights), ("refined", model.refined))
        )
    shared.destroy()
    return model


def score_documents(documents: DataFrame) -> DataFrame:
    """Scores every document by a model of those that are not held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those with a training
    occurrence), train_tokens, base_score (log10 probability by smoothed word frequencies), score
    (by the mixing model) and bits_per_byte (of the text as the model reads it).  Needs doc_id and
    text; other columns are ignored.  A null text has only an end; a null doc_id is held out.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "word-scores")
    texts = documents.select("doc_id", F.encode("text", "utf-8").alias("data"))
    texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    pieces = spark.read.parquet(f"{folder}/counts")
    is_junction = F.substring("word", REACH + 1, 1) == F.lit(b" ")
    words, junctions = pieces.where(~is_junction), pieces.where(is_junction)
    both = pieces.where("n > 0").groupBy(is_junction.alias("junction"), F.floor(F.log2("n")).alias("level")).agg(
        F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    rows = [r for r in both if not r["junction"]]
    levels = {r["level"]: r["words"] for r in rows}
    tokens, distinct = sum(r["n"] for r in rows), sum(levels.values())
    model = spark.sparkContext.broadcast(train(pieces, levels))
    scale = np.log10(tokens + SMOOTHING * (distinct + 1))

    def score(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_WORDS):
                part = batch.slice(at, SCORED_WORDS)
                n = part["n"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part["word"], part["n"], pa.array(np.log10(n + SMOOTHING) - scale), pa.array(model.value.log10(part["word"].to_pylist()))],
                    ["word", "n", "base", "score"],
                )

    def score_junctions(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_WORDS):
                part = batch.slice(at, SCORED_WORDS)
                own = part["word"].to_pylist()
                numbers = [int.from_bytes(p[:REACH] + (p[REACH + 1 :] + b" \0")[:REACH], "big") for p in own]
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), part["n"], pa.array(model.value.log10(own))], ["number", "n", "score"])

    least = _least_count({r["level"]: r["words"] for r in both if r["junction"]}, KNOWN_JUNCTIONS)
    often = junctions.where(F.col("n") >= least).mapInArrow(score_junctions, "number long, n long, score double").toArrow()
    known, known_scores = np.full(KNOWN_PLACES, -1), np.zeros(KNOWN_PLACES)
    order = np.argsort(often["n"].to_numpy())
    numbers = often["number"].to_numpy()[order]
    places = _known_places(numbers)  # where two meet, the more frequent one stays
    known[places], known_scores[places] = numbers, often["score"].to_numpy()[order]
    looked_up = spark.sparkContext.broadcast((known, known_scores))

    words.mapInArrow(score, "word binary, n long, base double, score double").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    top = scored.where(F.col("n") >= _least_count(levels, FREQUENT_WORDS)).where("n > 0").select("word", "base", "score")
    frequent = spark.sparkContext.broadcast(FrequentWords(top.toArrow()))
    doc_id_type = documents.schema["doc_id"].dataType.simpleString()

    def read(batches):
        """Sums over the junctions and frequent words of each document, and a row for each of its other words."""
        places, base, score = frequent.value.places, frequent.value.base, frequent.value.score
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            joined, numbers, text, held, heads = [], [], [], [], []
            found = {name: [] for name in ("row", "word", "times", "doc_id", "tokens", "bytes", "known", "base", "score")}
            for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["data"], strict=True):
                words = _words(data.as_py())
                held.append(words)
                heads.append(len(found["row"]))
                if len(held) == JOINED_TEXTS or len(heads) == batch.num_rows:
                    sums, others, places_of_others = _look_up_junctions(held, *looked_up.value)
                    joined.append(sums)
                    numbers.append(others)
                    text.append(places_of_others + len(heads) - len(held))
                    held = []
                counts = Counter(words)
                at = [places.get(w, -1) for w in counts]
                times = np.fromiter(counts.values(), np.int64, len(counts))
                at = np.array(at)
                own = at >= 0
                others = [w for w, i in zip(counts, own.tolist(), strict=True) if not i]
                n, more = int(times[own].sum()), [None] * len(others)
                found["row"] += [row] * (len(others) + 1)
                found["word"] += [END + row.to_bytes(8, "big"), *others]  # no word: spreads these rows in the join
                found["times"] += [0, *times[~own].tolist()]
                found["doc_id"] += [doc_id, *more]
                found["tokens"] += [len(words), *more]
                found["bytes"] += [sum(map(len, words)) + len(words), *more]
                found["known"] += [n, *more]
                found["base"] += [float(times[own] @ base[at[own]]), *more]
                found["score"] += [float(times[own] @ score[at[own]]), *more]
                row += 1
            rest = model.value.junctions_log10(np.concatenate(numbers), np.concatenate(text), len(heads))
            for i, total in zip(heads, (np.concatenate(joined) + rest).tolist(), strict=True):
                found["score"][i] += total
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(found.values(), [pa.int64(), pa.binary(), pa.int64(), batch["doc_id"].type, *[pa.int64()] * 3, *[pa.float64()] * 2], strict=True)], list(found))

    parts = texts.mapInArrow(
        read, f"row long, word binary, times long, doc_id {doc_id_type}, tokens long, bytes long, known long, base double, score double"
    )
    rest = scored.select("word", "n", F.col("base").alias("word_base"), F.col("score").alias("word_score"))
    times = F.col("times")
    joined = parts.join(rest, "word", "left").select(
        "row", "doc_id", "tokens", "bytes",
        F.coalesce("known", F.when(F.col("n") > 0, times).otherwise(0)).alias("known"),
        F.coalesce("base", times * F.col("word_base")).alias("base"),
        F.coalesce("score", times * F.col("word_score")).alias("score"),
    )
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"), F.sum("bytes").alias("bytes"),
        F.sum("known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"),
    )
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0
    return sums.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", "score", (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
