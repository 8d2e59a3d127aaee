"""Token counts of texts by two look-ups inside each task, without a shuffle of words.

A compact table of the most frequent words and their token counts goes to every task. Words outside it are
encoded once per worker and kept in a cache of bounded size. Counts are exact whatever the table holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import WordCache, load_tokenizer, spaced_words, without_marks
from tidepool.operators.sketches import merge_summaries, merge_tree

#: Counters that a task keeps beyond the words asked for, so that the last of these are still counted well.
SPARE = 1_000


def frequent_words(docs: DataFrame, text_col: str, words: int) -> list[str]:
    """The most frequent words of all ``docs``; at most ``words`` of them.

    Words aren't exchanged: each task keeps a summary with a fixed number of counters, and the summaries are merged a few at a time. A word
    found more than once in ``words`` + ``SPARE`` words is never missed.
    """
    rows = docs.select(F.col(text_col).alias("text")).where("text is not null")
    room = words + SPARE

    def summary(counts: Counter) -> pd.DataFrame:
        return merge_summaries(pd.Series(list(counts.keys()), dtype=object), pd.Series(list(counts.values()), dtype="int64"), room)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(spaced_words(text))
                if len(counts) > 6 * room:
                    kept = summary(counts)
                    counts = Counter(dict(zip(kept["word"], kept["count"].tolist(), strict=True)))
        yield summary(counts)

    merged = merge_tree(rows.mapInPandas(count, "word string, count long"), room, fan_in=8)
    return [row["word"] for row in merged.orderBy(F.desc("count"), "word").limit(words).collect()]


def token_counts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512,
    table_words: int = 50_000,
) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit (n_tokens > ``limit``) for every row of ``docs``.

    Tokens are those of a byte-level tokenizer file without added begin or end tokens. Null texts count as empty, with no
    tokens. Other columns are ignored; repeated rows give repeated results; an empty table gives no rows.
    The table holds the ``table_words`` most frequent words of all rows.
    """
    context = docs.sparkSession.sparkContext
    words = frequent_words(docs, text_col, table_words)
    encoded = load_tokenizer(tokenizer_path).encode_batch_fast(words, add_special_tokens=False) if words else []
    table = context.broadcast({word: len(tokens) for word, tokens in zip(words, encoded, strict=True)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        lengths = WordCache(lambda new: [len(x) for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)], table.value, cut=without_marks)
        for batch in batches:
            numbers = []
            for text in batch.pop("text"):
                parts = spaced_words(text)
                found = list(map(lengths.get, parts))
                if None in found:
                    lengths.learn(parts)
                    found = map(lengths.__getitem__, parts)
                numbers.append(sum(found))
            yield batch.assign(n_tokens=numbers)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
