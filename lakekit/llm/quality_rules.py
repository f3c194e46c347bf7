"""Quality rules for documents: word and line counts, and perplexity bands per language.

A document is rejected when it is very short, repeats much of its own wording, or when its
perplexity under a language model of its own language lies outside that language's band: far above
it stands noise, far below it text that only repeats stock phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.language_model import SPACES, KneserNeyModel, gram_codes, length_class

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: A band reaches this many robust standard deviations of texts of equal length below and above their
#: median.  Little lies below it: ordinary texts of 60 words or more stay within four deviations.
WIDTH_BELOW, WIDTH_ABOVE = 6.0, 10.0
#: Least reach of a band below and above the median, in log10 perplexity.  Above, it holds texts in
#: another language than stated, which lie about 0.8 above it; random letters lie at least 1.05 above.
#: Texts put together from a few stock phrases lie 0.1 or more below it.
LEAST_BELOW, LEAST_ABOVE = 0.06, 1.0
#: Texts from which a band is measured, or half of a language's texts if it has fewer than twice as
#: many; lengths with fewer take the band of the next shorter ones.
BAND_TEXTS = 20
#: N-grams that one task counts before it passes them on.
HELD_GRAMS = 1 << 20
SYMBOLS_BYTES = b"#*$%&|<>"
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[i : i + n] * _MIX[i] for i in range(WINDOW))
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbol characters, repeated lines and repeated words of one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    word_bytes = b"".join(words)
    chars = len(word_bytes.decode("utf-8", "surrogatepass"))
    symbols = len(data) - len(data.translate(None, SYMBOLS_BYTES))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def _count_grams(batches):
    """Occurrences of each n-gram per language in one partition, and the texts that hold it."""
    waiting: dict[str | None, list[tuple[np.ndarray, np.ndarray]]] = {}
    held = 0

    def rows():
        for lang, parts in waiting.items():
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([c for _, c in parts])).astype(np.int64)
            columns = [grams.view(np.int64), n, np.bincount(at)]
            for start in range(0, len(grams), 1 << 16):
                own = [pa.array(c[start : start + (1 << 16)]) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own[0]), pa.string()), *own], ["lang", "gram", "n", "texts"])
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            parts = [np.unique(codes, return_counts=True) for codes in gram_codes(text.as_py() or "")]
            if len(parts) > 1:
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                parts = [(grams, np.bincount(at, np.concatenate([c for _, c in parts])))]
            # the n-gram of spaces gives every language a model, whatever its texts share
            waiting.setdefault(lang, [(np.array([SPACES], np.uint64), np.ones(1))]).extend(parts)
            held += sum(len(g) for g, _ in parts)
            if held > HELD_GRAMS:
                yield from rows()
                held = 0
    yield from rows()


@dataclass
class QualityModel:
    """Language models and perplexity bands by language.

    bands: by length class of the texts, the median of log10 perplexity and its robust standard deviation.
    """

    models: dict[str | None, KneserNeyModel]
    bands: dict[str | None, list[tuple[float, float]]]

    def judge(self, lang: str | None, text: str | None) -> tuple:
        """Counts of a text, base_failed, log10 perplexity, band and kept."""
        counts = text_counts(text)
        n_words, repeated = counts[0], counts[-1]
        failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
        if not text or lang not in self.bands:
            return *counts, failed, None, None, None, not failed
        total, units = self.models[lang].text_log10(text)
        perplexity, bands = -total / units, self.bands[lang]
        middle, deviation = bands[min(length_class(n_words), len(bands) - 1)]
        low = middle - min(max(WIDTH_BELOW * deviation, LEAST_BELOW), middle / 2)  # 0 is out of any text's reach
        high = middle + max(WIDTH_ABOVE * deviation, LEAST_ABOVE)
        return *counts, failed, perplexity, low, high, not failed and low <= perplexity <= high


def fit_quality(documents: DataFrame) -> QualityModel:
    """Language models and bands from all documents (text, lang), for every language that occurs.

    An n-gram that only one text holds is left out, or noise would speak for itself.  The driver
    receives the others of each language with their counts.  Long texts also show how the perplexity
    of shorter ones varies, by their first 1, 2, 4, ... words.
    """
    texts = documents.select("lang", "text")
    counts = texts.mapInArrow(_count_grams, "lang string, gram long, n long, texts long").groupBy("lang", "gram")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).where((F.col("texts") > 1) | (F.col("gram") == SPACES)).drop("texts").toArrow()
    langs = counts["lang"].combine_chunks().dictionary_encode("encode")
    grams, times, place = counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy(), langs.indices.to_numpy()
    models = {lang: KneserNeyModel(grams[place == i], times[place == i]) for i, lang in enumerate(langs.dictionary.to_pylist())}
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def score(batches):
        for batch in batches:
            langs, classes, scores = [], [], []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                if text := text.as_py():
                    found = shared.value[lang].perplexities(text)
                    langs += [lang] * len(found)
                    classes += range(len(found))
                    scores += found
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(classes, pa.int32()), pa.array(scores, pa.float64())], ["lang", "length", "score"])

    lengths = texts.mapInArrow(score, "lang string, length int, score double").groupBy("lang", "length")
    found = lengths.agg(F.count("*").alias("texts"), F.percentile_approx("score", [0.25, 0.5, 0.75], 10000).alias("q")).collect()
    bands: dict[str | None, list[tuple[float, float]]] = {}
    least: dict[str | None, float] = {}
    for row in sorted(found, key=lambda r: r["length"]):
        own = bands.setdefault(row["lang"], [])
        if row["texts"] >= least.setdefault(row["lang"], min(BAND_TEXTS, row["texts"] / 2)):
            own.append((row["q"][1], (row["q"][2] - row["q"][0]) / 1.349))
    return QualityModel(models, bands)


def judge_quality(documents: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """Judges every document by a model, which is fitted to them if none is given.

    Returns one row per input row: doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, log10_perplexity, perplexity_low and perplexity_high (the band; null
    without text) and kept.  Needs doc_id, text and lang and ignores other columns.  A null text
    counts as no words and is rejected; a null language is a language of its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or fit_quality(documents))
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {doc_id}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, log10_perplexity double, perplexity_low double, perplexity_high double, kept boolean"
    )

    def judge(batches):
        types = [pa.int64()] * 5 + [pa.bool_()] + [pa.float64()] * 3 + [pa.bool_()]
        names = [field.split()[0] for field in schema.split(",")]
        for batch in batches:
            rows = [shared.value.judge(lang, text.as_py()) for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True)]
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            found = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], *found], names)

    return documents.select("doc_id", "lang", "text").mapInArrow(judge, schema)


def keep_good(documents: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model or fit_quality(documents))

    def choose(batches):
        for batch in batches:
            pairs = zip(batch["lang"].to_pylist(), batch["text"], strict=True)
            yield batch.filter(pa.array([shared.value.judge(lang, text.as_py())[-1] for lang, text in pairs], pa.bool_()))

    return documents.mapInArrow(choose, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
