"""Secrets in texts with very many or very long strings, and in tables with odd rows.  All strings are made up."""

import random
import time

from corpus import documents

from lakekit.llm import secret_scan


def scan(spark, texts):
    return {r["doc_id"]: r["secrets"] for r in secret_scan.scan_secrets(documents(spark, texts)).select("doc_id", "secrets").collect()}


def test_long_strings_give_a_result(spark):
    rng = random.Random(3)
    letters = "".join(rng.choices("abcdefghijKLMNOPQRST0123456789", k=60_000))
    found = scan(spark, ["q7-" * 100_000, letters, "a-" * 50_000 + "7b", "path/to/some/module-v2/file_name1"])
    assert found[0] == [] and found[3] == []
    assert [(s["start"], s["end"], s["kind"]) for s in found[1]] == [(0, 60_000, "entropy")]


def test_time_grows_with_the_hits(spark):
    rng = random.Random(4)

    def text(hits):
        """Hexadecimal strings, every other within a longer random string."""
        value = lambda: "".join(rng.choices("0123456789abcdef", k=24))
        return " ".join(value() if i % 2 else f"Zq8{value()}Xw5Tr-Kp" for i in range(hits))

    scan(spark, [text(10)])
    seconds = []
    for hits in (4000, 16000):
        start = time.monotonic()
        found = scan(spark, [text(hits)])[0]
        seconds.append(time.monotonic() - start)
        assert len(found) == hits and {s["kind"] for s in found} == {"hex"}
    assert seconds[1] < 8 * seconds[0] + 1


def test_candidates_beside_and_within_fixed_secrets(spark):
    random_one = "q9Zt7LmX2vB4nK8pR1sW6yD3"
    texts = [f"password={random_one} {random_one}", f"{random_one} secret:{random_one}", f"{random_one} deadbeefdeadbeefdeadbeef {random_one}"]
    kinds = [[s["kind"] for s in secrets] for _, secrets in sorted(scan(spark, texts).items())]
    assert kinds == [["assign", "entropy"], ["entropy", "assign"], ["entropy", "hex", "entropy"]]


def test_empty_table(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], "doc_id long, text string, secrets string")).count() == 0
