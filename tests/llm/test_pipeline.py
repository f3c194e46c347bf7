"""The corpus pipeline stage by stage on a small corpus."""

import corpus_pipeline
from corpus import ODD_TEXTS, prose


def test_stages_take_effect(spark, tmp_path):
    secret = prose(50) + " password=hunter22 "  # made up for the test
    texts = [*ODD_TEXTS, *(prose(s) for s in range(40)), prose(3), prose(3).lower(), secret]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(20, texts[20], "en", "s", len(texts[20]))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < 3:
            assert docs.columns == columns
            kept.append({r["doc_id"]: r for r in docs.collect()})
            assert number == 0 or len(kept[-1]) == docs.count()
    prose_ids = set(range(len(ODD_TEXTS), len(ODD_TEXTS) + 40))
    assert prose_ids <= set(kept[0]) and not {0, 1, 2, 3, 4} & set(kept[0])
    last = len(texts) - 1
    assert set(kept[1]) == set(kept[0]) - {last - 1, last - 2}
    assert kept[2][last]["text"] == secret.replace("password=hunter22", "[SECRET]")
    assert kept[2][last]["n_chars"] == len(kept[2][last]["text"])
    assert {r["doc_id"] for r in docs.collect()} == set(kept[2])


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
