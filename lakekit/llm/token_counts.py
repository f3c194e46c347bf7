"""Token counts of whole documents without their token ids.

A first pass gathers the distinct words of all documents in a table and counts the tokens of each word
once.  A second pass takes the word frequencies of every document, joins them to that table and sums.
Frequent words are looked up where the documents are read, so that only rarer ones are shuffled.
"""

from __future__ import annotations

from collections import Counter
from operator import mul

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.tokenizers import ByteVocabulary, load_vocabulary, tokenizer_file, words_with_space
from lakekit.session import new_run_dir

#: Longest text, in tokens, that still fits a training context.
TOKEN_LIMIT = 512
#: A word is frequent if it makes up at least one in so many occurrences, so there are at most so many.
FREQUENT_SHARE = 1 << 20
#: Longer words, in characters, are hardly ever repeated; their tokens are counted where they stand.
LONGEST_WORD = 64
#: Distinct words that one task counts before it passes them on.
HELD_WORDS = 500_000


def split_text(vocabulary: ByteVocabulary, text: str) -> tuple[list[str], list[str], int]:
    """Words of the table, words too long for it, and the number of special tokens in a text."""
    sections = vocabulary.sections(text)
    words = [word for section in sections[::2] if section for word in words_with_space(section)]
    if len(text) <= LONGEST_WORD or max(map(len, words), default=0) <= LONGEST_WORD:
        return words, [], len(sections) // 2
    return [w for w in words if len(w) <= LONGEST_WORD], [w for w in words if len(w) > LONGEST_WORD], len(sections) // 2


def count_word_tokens(texts: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """One row per distinct word of a column of texts: word, n (its occurrences) and tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def gather(batches):
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                counts.update(split_text(shared.value, value.as_py() or "")[0])
                if len(counts) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def encode(batches):
        encoding = shared.value.encoding
        for batch in batches:
            tokens = pa.array(map(len, encoding.encode_ordinary_batch(batch["word"].to_pylist(), num_threads=1)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], ["word", "n", "tokens"])

    distinct = texts.select("text").mapInArrow(gather, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(encode, "word string, n long, tokens long")


def count_tokens(documents: DataFrame, vocabulary: ByteVocabulary, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit for every row.

    Needs doc_id and text and ignores other columns.  A null text counts as empty: no bytes, no
    tokens.  Special tokens written out in a text count as one token.  Repeated rows stay repeated.
    The table of words is written to the shared folder of the session.
    """
    spark = documents.sparkSession
    path = f"{new_run_dir(spark, 'word-tokens')}/words"
    count_word_tokens(documents, vocabulary).write.parquet(path)
    words = spark.read.parquet(path)
    occurrences = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("n") * FREQUENT_SHARE >= occurrences).select("word", "tokens").toPandas()
    shared = spark.sparkContext.broadcast((vocabulary, dict(zip(frequent["word"], frequent["tokens"].tolist(), strict=True))))

    def read(batches):
        """A row for each document with the tokens of its frequent words, and one for each of its other words."""
        vocabulary, known = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            found = {name: [] for name in ("row", "word", "times", "doc_id", "n_bytes", "own")}
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = value.as_py() or ""
                words, long_words, total = split_text(vocabulary, text)
                total += sum(len(vocabulary.encoding.encode_ordinary(word)) for word in long_words)
                frequencies = Counter(words)
                total += sum(map(mul, frequencies.values(), [known.get(word, 0) for word in frequencies]))
                others = [word for word in frequencies if word not in known]
                more = [None] * len(others)
                found["row"] += [row] * (len(others) + 1)
                found["word"] += [f"\0{row}", *others]  # occurs 0 times: only spreads these rows in the join
                found["times"] += [0, *map(frequencies.__getitem__, others)]
                found["doc_id"] += [doc_id, *more]
                found["n_bytes"] += [len(text.encode("utf-8")), *more]
                found["own"] += [total, *more]
                row += 1
            types = [pa.int64(), pa.string(), pa.int64(), batch["doc_id"].type, pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(found.values(), types, strict=True)], list(found))

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    parts = documents.select("doc_id", "text").mapInArrow(
        read, f"row long, word string, times long, doc_id {doc_id}, n_bytes long, own long"
    )
    tokens = F.coalesce("own", F.col("times") * F.col("tokens"))
    return (
        parts.join(words.select("word", "tokens"), "word", "left").groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than TOKEN_LIMIT."""
    vocabulary = load_vocabulary(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
