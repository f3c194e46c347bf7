"""Spelling variants against a comparison of all pairs of words."""

import random

from lakekit.llm.spelling_variants import count_words, find_variants, word_runs


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(words):
    forms = {}
    found = {}
    for word, n in words.items():
        others = sorted((-words[o], o) for o in words if near(word, o))
        usual = others[0][1] if others and -others[0][0] >= 5 * n else None
        forms[word] = usual
        found[word] = [usual, None, n, len(others), words[usual] if usual else None]
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        row[1] = root
    return {word: tuple(row) for word, row in found.items()}


def check(spark, words):
    rows = find_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == plain(words)


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = {}
    for _ in range(60):
        base = "".join(rng.choices("abéÿ", k=rng.randint(6, 8)))
        words[base] = rng.choice([5, 600, 90000])
        for _ in range(8):
            at, letter = rng.randrange(len(base)), rng.choice("abcé")
            made = rng.choice([base[:at] + letter + base[at:], base[:at] + letter + base[at + 1 :], base[:at] + base[at + 1 :]])
            words.setdefault(made, rng.choice([5, 5, 20, 100, 3000]))
    check(spark, words)


def test_repeated_letters_chains_and_ties(spark):
    check(spark, {"aaaaaa": 10, "aaaaaaa": 50, "aaaaaaaa": 250, "aaaaaaab": 1250, "baaaaaab": 6250, "bbaaaaab": 31250})
    check(spark, {"colour": 5, "colora": 25, "colorb": 25, "colou": 25, "colours": 25, "lonely": 7})


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Straße STRASSE strasse, Éclair éclair " * 3), (2, None), (3, ""), (4, "12 ... " + "strassen " * 5000), (5, "short " * 9)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    words = count_words(docs.selectExpr("doc_id", "text").select(word_runs(docs["text"]).alias("runs")).selectExpr("explode(runs) as word"))
    assert {r["word"]: r["n"] for r in words.collect()} == {"strasse": 6, "strassen": 5000}
    assert find_variants(words.where("n < 0")).count() == 0
