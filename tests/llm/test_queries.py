"""The columns that the whole-table jobs derive, against plain Python over small tables."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidepool.llm import queries

# Invented texts: empty ones, white space, other scripts, one passage of over 50 bytes in three documents, and equal texts.
PASSAGE = "the ferry to the outer islands leaves at dawn on every second day of the month"
TEXTS = {
    9: None, 3: "", 5: " \n ", 12: f"Notice: {PASSAGE}.", 14: f"{PASSAGE} and {PASSAGE}", 21: "wörld 漢字 \U0001f600", 22: "same words", 23: "same words",
    30: "word " * 700, 31: f"So, {PASSAGE}!",
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "x", 0) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, shard string, n_tokens int").write.parquet(f"{folder}/documents.parquet")
    return folder


def encoded(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return {i: tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids for i in sorted(TEXTS)}


def test_token_archive(spark, root):
    want, start = [], 0
    for number, ids in encoded("word_bpe_49k.json").items():
        ids = [*ids, 2]
        want.append((number, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = queries.token_archive(spark, root).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == want


def test_token_counts(spark, root):
    want = [(i, len((TEXTS[i] or "").encode()), len(ids), len(ids) > 512) for i, ids in encoded("byte_bpe_50k.json").items()]
    assert sorted(map(tuple, queries.document_token_counts(spark, root).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect())) == want


def test_shards(spark, root):
    found = {row["doc_id"]: row for row in queries.balanced_shards(spark, root).collect()}
    assert found.keys() == TEXTS.keys()
    for number, row in found.items():
        data = (TEXTS[number] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
    slots = sorted((row["shard"], row["slot"]) for row in found.values())
    assert all(slot == 0 or (shard, slot - 1) in slots for shard, slot in slots) and len(set(slots)) == len(TEXTS)


def test_repeats_removed(spark, root, size=50):
    want, seen = [], set()
    for number in sorted(TEXTS):
        data = (TEXTS[number] or "").encode()
        strings = [data[i : i + size] for i in range(len(data) - size + 1)]
        gone = np.zeros(len(data) + 1, bool)
        for i, string in enumerate(strings):
            gone[i : i + size] |= string in seen
        seen.update(strings)
        kept = bytes(byte for byte, removed in zip(data, gone) if not removed)
        want.append((number, len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), sha256(kept).hexdigest()))
    found = queries.repeats_removed(spark, root).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == want and sum(row[3] for row in want) == 3
