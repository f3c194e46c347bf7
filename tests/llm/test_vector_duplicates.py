"""Links of near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from lakekit.llm import vector_duplicates


def plain(ids, vectors):
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    group = np.arange(len(ids))
    while True:
        new = np.array([group[row].min() for row in linked])
        if (new == group).all():
            break
        group = new
    return {i: (int(linked[k].sum()) - 1, min(ids[m] for m in np.flatnonzero(group == group[k]))) for k, i in enumerate(ids)}


@pytest.mark.parametrize("block", [4096, 40])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_duplicates, "LIST_SIZE", 100)
    rng = np.random.default_rng(9)
    base = rng.normal(size=(500, 32))
    near = base[:60].repeat(5, axis=0) + rng.normal(size=(300, 32)) * rng.uniform(0.05, 0.5, (300, 1))
    vectors = np.concatenate([base, near, base[:1].repeat(100, axis=0), 3 * base[1:2]])
    ids = (rng.permutation(len(vectors)) + 10).tolist()
    odd = [(0, None), (1, []), (2, [0.0] * 32), (3, [float("nan")] * 32), (4, [None] + [1.0] * 31), (5, [float("inf")] * 32), (6, [1.0, 2.0])]
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)] + [(i, v, None) for i, v in odd]
    found = vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, item int")).collect()
    assert len(found) == len(rows)
    found = {r["vec_id"]: r for r in found}
    for i, _ in odd:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    expected = plain(ids, vectors)
    links = sum(n for n, _ in expected.values())
    assert all(found[i]["n_links"] <= n for i, (n, _) in expected.items())
    assert sum(found[i]["n_links"] for i in expected) >= 0.99 * links
    assert np.mean([found[i]["component_id"] == c for i, (_, c) in expected.items()]) >= 0.99


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_duplicates.link_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [1.0, 0.0]), (7, [1.0, 0.0]), (7, [1.0, 0.0]), (5, [0.0, 1.0]), (9, [2.0, 0.1])]
    found = vector_duplicates.link_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in found) == [(0, 0, 0), (5, 0, 5), (7, 2, 7), (7, 2, 7), (9, 2, 7)]


def test_vectors_of_every_length_are_linked_among_themselves(spark):
    rng = np.random.default_rng(1)
    rows = []
    for length, n in ((64, 300), (63, 8), (40, 3), (7, 2), (1, 2)):
        base = rng.normal(size=length)
        rows += [(len(rows) + k, (base + 0.01 * k).tolist()) for k in range(n)]
    found = {r["vec_id"]: r["component_id"] for r in vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    first = {}
    for i, vector in rows:
        cosine = np.dot(vector, rows[first.setdefault(len(vector), i)][1]) / np.linalg.norm(vector) / np.linalg.norm(rows[first[len(vector)]][1])
        if cosine >= 0.9:
            assert found[i] == first[len(vector)], (i, len(vector))
    assert {found[first[n]] for n in first} == set(first.values())


def test_recall_of_links_that_barely_reach_the_threshold(spark):
    """Pairs with a cosine from 0.9 to 0.95 among 20,000 vectors in 40 lists."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(18_000, 64))
    near = base[:2000] + rng.normal(size=(2000, 64)) * rng.uniform(0.33, 0.46, (2000, 1))
    units = np.concatenate([base, near])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = np.flatnonzero((units[:2000] * units[18_000:]).sum(axis=1) >= 0.9)
    found = vector_duplicates.link_vectors(spark.createDataFrame(list(enumerate(units.tolist())), "vec_id long, embedding array<double>"))
    components = {r["vec_id"]: r["component_id"] for r in found.collect()}
    assert len(linked) > 1000
    assert np.mean([components[18_000 + i] == components[i] for i in linked.tolist()]) >= 0.99
