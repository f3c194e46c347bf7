"""Language-model scores: exact word statistics, and better predictions of held-out texts."""

import math
import pickle
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD_TEXTS, documents, prose

from lakekit.llm import context_mixing


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("frequent", [1 << 18, 4])
def test_base_scores_match_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(context_mixing, "FREQUENT_WORDS", frequent)
    texts = [*ODD_TEXTS, *(prose(s, 200) for s in range(150))]
    found = {r["doc_id"]: r for r in context_mixing.score_documents(documents(spark, texts).repartition(3)).collect()}
    counts = Counter(t for i, text in enumerate(texts) if zlib.crc32(str(i).encode()) % 10 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row, own = found[i], tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (zlib.crc32(str(i).encode()) % 10 == 0, len(own), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in own)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        assert row["score"] < 0
    held_out = [r for i, r in found.items() if r["held_out"] and i >= len(ODD_TEXTS)]
    # word frequencies give every unseen word the same share, while the model pays for its spelling
    assert sum(r["score"] for r in held_out) > 1.05 * sum(r["base_score"] for r in held_out)
    assert sum(r["bits_per_byte"] for r in held_out) / len(held_out) < 3


def test_probabilities_of_one_byte_add_up_to_one(spark):
    words = spark.createDataFrame([(f"{a}{b}".encode(), 3) for a in "abcd" for b in "xyz"], "word binary, n long")
    model = context_mixing.train(words, {1: 12})
    data = [bytes([b]) for b in range(256) if b != 32]
    total = 0.0
    for k in range(0, 255, 50):
        part = data[k : k + 50]
        codes, hashes, word = context_mixing._context_slots(part)
        found = np.zeros(len(codes))
        for slots, bit in context_mixing._bits(codes, hashes):
            p = model._mix(model.odds[slots].astype(np.float32) / 12, model.seen[slots])[1]
            found += np.log(np.where(bit, p, 1 - p))
        total += float(np.exp(found[::2]).sum())
    assert total <= 1.001


def test_empty_table_and_repeated_rows(spark):
    assert context_mixing.score_documents(documents(spark, [])).count() == 0
    rows = [(None, "a b"), (3, "a b"), (3, "a b"), (3, None)]
    found = context_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found) == [(0, 3), (3, 1), (3, 3), (3, 3)]


def test_mixer_learns_from_every_occurrence(monkeypatch):
    learned, learn = [], context_mixing.MixingModel.learn

    def counted(self, words, counts, rate=0.02):
        learned.append(dict(zip(words, counts, strict=True)))
        learn(self, words, counts, rate)

    monkeypatch.setattr(context_mixing, "LEARNING_STEPS", 1)
    monkeypatch.setattr(context_mixing.MixingModel, "learn", counted)
    counts = {b"the": 100_000} | {f"w{i}".encode(): 1 + i % 7 for i in range(70_000)}
    batch = pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
    model, size = context_mixing.MixingModel([]), 10_000
    found = list(context_mixing._learn(SimpleNamespace(value=model), model.weights, model.refined, size)([batch]))
    assert found[0]["n"].to_pylist() == [sum(counts.values())]
    total = Counter()
    for step in learned:
        assert sum(step.values()) == pytest.approx(size, rel=0.02)
        total.update(step)
    assert total == pytest.approx(counts)


def test_pieces_have_the_contexts_of_the_whole_text():
    texts = [context_mixing._words(text) for text in (b"Of the wording a b  wording", b"", b"zero\x00byte to \xc3\xa4 the")]
    pieces = context_mixing._junction_pieces(np.concatenate([context_mixing._junctions(texts[:2]), context_mixing._junctions(texts[2:])])).to_pylist()
    data, hashes, _ = context_mixing._context_slots(pieces + [word for words in texts for word in words], whole=False)
    expected = []
    for words in texts:
        text = context_mixing.START + b" " + b" ".join(words) + b" "
        for i in range(4, len(text)):
            contexts = [int.from_bytes(text[i - k : i], "little") + (k << 56) for k in range(5)]
            expected.append((text[i], *context_mixing.mix(np.array(contexts, np.uint64)).tolist()))
    assert sorted(zip(data.tolist(), *hashes[:5].tolist(), strict=True)) == sorted(expected)


def test_the_order_of_words_matters(spark):
    words = "grain harvest follows summer while winter brings snowfall".split()
    texts = [" ".join(words)] * 60 + [" ".join(reversed(words))]
    rows = [(i, text) for i, text in zip([*range(1, 61), None], texts, strict=True)]  # without an id, a text is held out
    found = context_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    straight, shuffled = next(r for r in found if r["doc_id"] == 1), next(r for r in found if r["doc_id"] is None)
    assert shuffled["base_score"] == pytest.approx(straight["base_score"])
    assert shuffled["score"] < straight["score"] - 1


def test_what_is_sent_to_workers_holds_everything_once():
    model = context_mixing.MixingModel([])
    assert len(pickle.dumps(model)) < 1.1 * model.states.nbytes
    words = pa.table({"word": [f"w{i}".encode() for i in range(10_000)], "base": np.zeros(10_000), "score": np.ones(10_000)})
    frequent = pickle.loads(pickle.dumps(context_mixing.FrequentWords(words)))
    assert frequent.places[b"w77"] == 77
    assert len(pickle.dumps(context_mixing.FrequentWords(words))) < 1.1 * words.nbytes
