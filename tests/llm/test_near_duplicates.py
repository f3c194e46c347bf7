"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents, prose

from lakekit.llm import grouping, near_duplicates
from lakekit.llm.super_minhash import PLACES, signatures


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_groups(ids, texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {i: (len(sets[k]), min(ids[m] for m in range(len(ids)) if group[m] == group[k])) for k, i in enumerate(ids)}


def edited(text, edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture
def small_blocks(monkeypatch, request):
    """Blocks so small that groups of a few documents are dealt out over several cells."""
    if request.param:
        monkeypatch.setattr(near_duplicates, "BLOCK_ITEMS", 5)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)


@pytest.mark.parametrize("small_blocks", [False, True], indirect=True)
def test_groups_match_all_pairs(spark, small_blocks):
    base = prose(7)
    texts = [*ODD_TEXTS, *(prose(s) for s in range(20)), *(edited(base, k % 7, k) for k in range(60))]
    texts += [base.upper(), prose(3), "one", "ONE", "Two Words"]
    found = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    expected = plain_groups(list(range(len(texts))), texts)
    for r in found:
        assert (r["n_shingles"], r["component_id"]) == expected[r["doc_id"]]
        assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, prose(1)), (4, prose(1)), (4, prose(1)), (4, prose(2)), (9, prose(2)), (None, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in near_duplicates.group_near_duplicates(docs).collect())
    assert found == [(-1, -1, True), (-1, -1, True), (4, 4, True), (4, 4, True), (4, 4, True), (5, 5, True), (9, 4, False)]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for size, common in ((1, 1), (6, 3), (50, 40), (2000, 1600)):
        shares = []
        for _ in range(100):
            pool = rng.integers(1, 2**63, 2 * size - common).astype(np.uint64)
            places = signatures(np.concatenate([pool[:size], pool[size - common :]]), np.array([0, size, 2 * size]))
            shares.append((places[0] == places[1]).mean())
        true = common / (2 * size - common)
        assert abs(np.mean(shares) - true) < 0.02
        assert np.std(shares) <= 1.2 * np.sqrt(true * (1 - true) / PLACES) + 1e-9


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 160)] + [(-5, 159), (300, 301), (301, 300), (7, 7)]
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r["node"]: r["component"] for r in grouping.connected_components(df).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{k: -5 for k in [-5, *range(100, 160)]}, 300: 300, 301: 300}
