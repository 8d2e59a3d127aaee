import os
import zlib

import numpy as np
import pytest
import zstandard

from tidepool.llm.token_counts import frequent_words, token_counts
from tidepool.llm.token_files import id_encoder, read_token_files, train_dictionary, write_token_files
from tidepool.llm.words import load_tokenizer, spaced_words

TEXTS = [
    None, "", " ", "\n", "a b", "a  b", "a \n b", " lead and trail ", "It's  we'll\t\tgo", "x\n\n\ny", "  a  b", "a\x1c b\x1fc", "漢字 かな",
    "é á ́b", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<|startoftext|> x", "1234 5.6e7 --- !!", "word " * 3000, "y" * 5000,
    "\U0001f600 \U0001f468‍\U0001f469 ok", "ΑΣ Σ", "İstanbul ǅ", "tab\tsep \r\n end\r\n", "\x00 \x7f", "a\u0085 b", "\"So,\" (x). it's! l'é, a\u2019. U.S. 5% $5 ?! end...", "a᠎ b ​ c",
    "İ! İ, ש\u05c1. \ufb2a.", "Éa éA ÿß. ×÷ ªº! h\u0331 H\u0331, naïve, NAÏVE",
]
SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture
def rows():
    return [(i * 2, text, "clash") for i, text in enumerate(TEXTS)] + [(8, "a b", None)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_join_up_to_the_text():
    assert all("".join(spaced_words(text)) == text for text in TEXTS if text)


def test_counts_match_the_library(spark, rows):
    tokenizer = load_tokenizer(path("byte_bpe_50k.json"))
    for words in (0, 5, 1000):
        found = token_counts(spark.createDataFrame(rows, SCHEMA), path("byte_bpe_50k.json"), limit=100, table_words=words).collect()
        lengths = [len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text, _ in rows]
        assert sorted(map(tuple, found)) == sorted((d, len((t or "").encode()), n, n > 100) for (d, t, _), n in zip(rows, lengths, strict=True))


def test_frequent_words_count_all_rows(spark):
    texts = ["a a a b b", "c c c b b", "d d d b b"]  # b leads only in the sum
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(i, text, None) for i, text in enumerate(texts)], 3), SCHEMA)
    assert frequent_words(docs, "text", 1) == [" b"]


def test_files_give_back_the_ids(spark, rows, run_dir):
    tokenizer = load_tokenizer(path("word_bpe_49k.json"))
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), path("word_bpe_49k.json"), run_dir, end_id=2)
    found = sorted(read_token_files(spark, run_dir).collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in found] == sorted(d for d, *_ in rows)
    start, texts = 0, dict((d, t) for d, t, _ in rows)
    for row in found:
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == zlib.crc32(row["ids"])
        start += len(ids)


def test_words_seen_are_kept_for_the_next_task():
    encode = id_encoder(path("word_bpe_49k.json"), 2)
    encode("Müller, Müller. müller")
    assert id_encoder(path("word_bpe_49k.json"), 2) is encode
    assert id_encoder(path("word_bpe_49k.json"), None)("Müller.") == encode("Müller.")[:-4]


def test_dictionary_learns_from_all_of_a_text(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(zstandard, "train_dictionary", lambda size, samples: seen.extend(samples) or zstandard.ZstdCompressionDict(b"x"))
    docs = spark.createDataFrame([(i, "a " * 6000 + "b " * 6000 + str(i), None) for i in range(40)], SCHEMA)
    train_dictionary(docs, path("word_bpe_49k.json"), None, 65_536, 2000)
    a, b = (id_encoder(path("word_bpe_49k.json"), None)(word) for word in "ab")
    assert len(seen) == 40 and {len(ids) for ids in seen} == {16_384}
    assert any(ids.startswith(a) for ids in seen) and any(ids.startswith(b) for ids in seen)


def test_empty_table(spark, run_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts(none, path("byte_bpe_50k.json")).collect() == []
    write_token_files(none, path("word_bpe_49k.json"), run_dir)
    assert read_token_files(spark, run_dir).collect() == []
