"""Language identification: accuracy on texts not learned from, and odd rows."""

import numpy as np
from corpus import ODD_TEXTS

from lakekit.llm import language_id

ALPHABETS = {"el": "αβγδεζηθικλμνξοπρστυφχψω", "en": "abcdefghijklmnopqrstuvwxyz", "fi": "aäeiklmnoöprstuvy", "zh": "天地玄黄宇宙洪荒日月盈昃辰宿列张"}


def made_texts(seed, lang, n, words=60):
    """Made-up texts of syllables that are typical of a language."""
    source = np.random.default_rng(ord(lang[0]))
    syllables = ["".join(source.choice(list(ALPHABETS[lang]), 3)) for _ in range(25)]
    rng = np.random.default_rng(seed)
    return [" ".join("".join(rng.choice(syllables, 2)) for _ in range(words)) for _ in range(n)]


def learned(spark, names=tuple(ALPHABETS)):
    rows = [(text, lang, 1) for lang in names for text in made_texts(1, lang, 40)] + [(None, "en", 1), ("words", None, 1), ("", "en", 1)]
    return language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string, score int"))


def test_held_out_texts_and_odd_rows(spark):
    filters = learned(spark)
    assert filters.names == sorted(ALPHABETS)
    texts = [(lang, text) for lang in ALPHABETS for text in made_texts(2, lang, 20) + made_texts(3, lang, 20, words=2)]
    texts += [("odd", text) for text in [*ODD_TEXTS, "x", "12 34 !?", "x" * 3_000_000]]
    rows = [(i, text, lang, "clashes") for i, (lang, text) in enumerate(texts)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"), filters).collect()
    assert len(found) == len(texts)
    assert all(0 <= r["score"] <= 1 for r in found)
    known = [r for r in found if r["lang"] != "odd"]
    assert np.mean([r["lang_pred"] == r["lang"] for r in known]) >= 0.99
    for r in found:
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")), repr(r["text"])[:60]


def test_filters_name_all_languages_of_an_n_gram():
    rng = np.random.default_rng(5)
    grams = rng.integers(0, 2**64, 3000, np.uint64)
    language = np.repeat(np.arange(11), 300)[:3000]
    language = np.concatenate([language, np.full(300, 10)])
    grams = np.concatenate([grams, grams[:300]])  # those of the first language belong to the last as well
    names = [f"l{i:02}" for i in range(11)]
    filters = language_id.LanguageFilters.build(names, language, grams)
    masks = np.bitwise_and.reduce([filters.cells[cell] for cell in filters._places(grams)])
    bits = np.unpackbits(masks, axis=1, bitorder="little")
    assert all(bits[np.arange(len(grams)), language])
    assert all(bits[:300, 10])
    foreign = rng.integers(0, 2**64, 100_000, np.uint64)
    masks = np.bitwise_and.reduce([filters.cells[cell] for cell in filters._places(foreign)])
    measured = np.unpackbits(masks, axis=1, bitorder="little")[:, :11].mean(axis=0)
    assert np.allclose(measured, filters.false_positives(), atol=2e-3)


def test_nothing_to_learn_from_and_empty_tables(spark):
    schema = "text string, lang string"
    filters = language_id.learn_languages(spark.createDataFrame([], schema))
    assert [r["lang_pred"] for r in language_id.identify_languages(spark.createDataFrame([("a text", "en")], schema), filters).collect()] == ["und"]
    assert language_id.identify_languages(spark.createDataFrame([], schema), learned(spark, ("en",))).count() == 0
