"""Ranked search against plain scoring of every document."""

import math
import re
from collections import Counter

import pytest
from corpus import ODD_TEXTS, documents, prose

from lakekit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain(docs, queries, best):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = {}
    for query, text in queries:
        scores = []
        for doc_id, c in counted:
            m = 100 - 50 + 50 * sum(c.values()) * n // length if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(query, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return found


@pytest.mark.parametrize("postings", [1 << 21, 500])
def test_best_documents_match_plain_scores(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 20_000)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 100)
    texts = [*ODD_TEXTS, *(prose(seed, 30 + seed) for seed in range(200)), *[prose(7)] * 12]
    queries = [(i, prose(i, 25)) for i in range(12)] + [(50, None), (51, ""), (52, "ÜNÏCÖDÉ unknownterm 漢字かな"), (53, "THE the The"), (54, prose(7))]
    docs = documents(spark, texts).repartition(3)
    asked = spark.createDataFrame(queries, "query_id long, text string")
    found = {(r["query_id"], r["rank"]): (r["doc_id"], r["score"]) for r in lexical_search.search(docs, asked, best=10).collect()}
    assert found == plain(list(enumerate(texts)), queries, 10)


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    docs, queries = "doc_id long, text string, score string", "query_id string, text string"
    assert lexical_search.search(spark.createDataFrame([], docs), spark.createDataFrame([("q", "a")], queries)).count() == 0
    assert lexical_search.search(spark.createDataFrame([(1, "a", "")], docs), spark.createDataFrame([], queries)).count() == 0
    rows = [(None, "apple pear", ""), (3, "apple pear", ""), (3, "apple pear", ""), (4, "plum", ""), (5, "fig", ""), (6, None, "")]
    asked = [("q", "apple"), ("q", "apple"), (None, "plum")]
    found = lexical_search.search(spark.createDataFrame(rows, docs), spark.createDataFrame(asked, queries)).collect()
    assert sorted((str(r["query_id"]), r["rank"], r["doc_id"]) for r in found) == [("None", 1, 4), ("q", 1, 3), ("q", 2, 3), ("q", 3, None)]
