"""Token-id files: documents as id arrays, each compressed alone with one shared dictionary.

A file holds the compressed documents one after another, then an offset index, then a footer:

    document frames | (n + 1) uint64 offsets | n int64 ids | n uint64 token counts | footer
    footer: uint64 n | 32 bytes SHA-256 of the dictionary | 8 bytes magic

Token ids are little-endian uint32. A shared Zstandard dictionary, trained on a sample of serialized arrays,
keeps short documents small although each can be read without its neighbours. The hash in the
footer tells a reader which dictionary belongs to the file.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.files import attempt_file, open_new, open_old
from tidepool.llm.words import load_tokenizer, without_marks

MAGIC = b"TIDTOK01"
FOOTER = "<Q32s8s"
PIECE = 16_384
MANIFEST = "path string, first_id long, docs long, tokens long"
#: Letters that a tokenizer reads one by one, whatever stands beside them.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Words are forgotten when there are more; so many take about 200 MB.
KEPT_WORDS = 1_000_000


class WordIds(dict):
    """The serialized ids of words of UTF-8 bytes, each encoded when it is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        # what the model gets for a letter
        self.letters = str.maketrans({letter: self.cleaned(letter) for letter in map(chr, range(256)) if LATIN.fullmatch(letter)})
        sample = "Wörter"
        self.by_letter = self.cleaned(sample) == sample.translate(self.letters)

    def cleaned(self, word: str) -> str:
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        word = normalizer.normalize_str(word) if normalizer else word
        return " ".join(piece for piece, _ in cutter.pre_tokenize_str(word)) if cutter else word

    def __missing__(self, word: bytes) -> bytes:
        core, marks = without_marks(word)
        if marks:
            ids = self[core] + self[marks]
        else:
            text = word.decode()
            if self.by_letter and LATIN.fullmatch(text):  # nothing to compose or cut, so the model alone will do
                found = [token.id for token in self.model.tokenize(text.translate(self.letters))]
            else:
                found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


@lru_cache(1)  # the next task of a Python worker finds the words of the last one
def id_encoder(tokenizer_path: str, end_id: int | None):
    """A function from a text to its serialized token ids, with ``end_id`` after them.

    Words are cut at ASCII white space, which a tokenizer that drops white space never puts in a token.
    """
    known = WordIds(load_tokenizer(tokenizer_path))
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def serialize(text: str) -> bytes:
        if len(known) > KEPT_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, text.encode().split())) + end

    return serialize


def piece_of(ids: bytes) -> bytes:
    """``PIECE`` bytes of serialized ids from a place that their checksum picks, or all if they are fewer."""
    start = zlib.crc32(ids) % (max(0, len(ids) - PIECE) // 4 + 1) * 4
    return ids[start : start + PIECE]


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int | None, size: int, sample_rows: int) -> bytes:
    """A dictionary trained on the id arrays of about ``sample_rows`` documents; empty if they are too few.

    Of a long array, one piece of ``PIECE`` bytes from anywhere in it is used, which bounds the memory for training.
    """
    def samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        serialize = id_encoder(tokenizer_path, end_id)
        for batch in batches:
            yield pd.DataFrame({"ids": [piece_of(serialize(text)) for text in batch["text"]]})

    share = min(1.0, sample_rows / max(1, docs.count()))
    rows = docs.select("text").sample(share, seed=7).mapInPandas(samples, "ids binary").limit(2 * sample_rows).collect()
    try:
        return zstandard.train_dictionary(size, [bytes(row["ids"]) for row in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


class TokenFile:
    """Reads documents of one file, by position, without decompressing the others."""

    def __init__(self, path: str, dictionary: bytes):
        self.file = open_old(path)
        end = self.file.size() - struct.calcsize(FOOTER)
        n, digest, magic = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), end))
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file of this dictionary")
        index = self.file.read_at(24 * n + 8, end - 24 * n - 8)
        self.offsets = np.frombuffer(index, "<u8", n + 1)
        self.doc_ids = np.frombuffer(index, "<i8", n, 8 * n + 8)
        self.lengths = np.frombuffer(index, "<u8", n, 16 * n + 8)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, position: int) -> np.ndarray:
        """The token ids of the document at ``position``."""
        start, end = (int(x) for x in self.offsets[position : position + 2])
        frame = self.file.read_at(end - start, start)
        return np.frombuffer(self.decompressor.decompress(frame, max_output_size=4 * int(self.lengths[position])), "<u4")


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None, id_col: str = "doc_id",
    text_col: str = "text", dictionary_bytes: int = 65_536, sample_rows: int = 2_000, level: int = 3,
) -> DataFrame:
    """Write all ``docs`` as token files under ``folder`` in ascending id order; return the manifest of the files.

    The manifest has path, first_id, docs and tokens of each file; the dictionary lies beside the files.
    Null texts count as empty and rows without id as id 0; repeated rows are written repeatedly; an empty table
    gives an empty manifest. The dictionary is trained on about ``sample_rows`` documents, with at most
    ``PIECE`` bytes of ids from anywhere in each, which only affects size.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    shared = train_dictionary(rows, tokenizer_path, end_id, dictionary_bytes, sample_rows)
    with open_new(f"{folder}/dictionary") as out:
        out.write(shared)
    digest = hashlib.sha256(shared).digest()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((batch for batch in batches if len(batch)), None)
        if first is None:
            return
        serialize = id_encoder(tokenizer_path, end_id)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(shared))
        path = attempt_file(f"{folder}/tokens", ".tok")
        offsets, doc_ids, lengths = [0], [], []
        with open_new(path) as out:
            batch: pd.DataFrame | None = first
            while batch is not None:
                for text in batch["text"]:
                    ids = serialize(text)
                    frame = compressor.compress(ids)
                    out.write(frame)
                    offsets.append(offsets[-1] + len(frame))
                    lengths.append(len(ids) // 4)
                doc_ids.extend(batch["doc_id"])
                batch = next(batches, None)
            for values, kind in ((offsets, "<u8"), (doc_ids, "<i8"), (lengths, "<u8")):
                out.write(np.array(values, kind).tobytes())
            out.write(struct.pack(FOOTER, len(doc_ids), digest, MAGIC))
        yield pd.DataFrame({"path": [path], "first_id": [doc_ids[0]], "docs": [len(doc_ids)], "tokens": [sum(lengths)]})

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids (serialized) of every document under ``folder``.

    start counts the tokens of all documents before it.
    """
    with open_old(f"{folder}/dictionary") as file:
        shared = file.read()
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = F.sum("tokens").over(Window.orderBy("first_id", "path")) - F.col("tokens")  # one row per file
    files = manifest.withColumn("before", before)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"], strict=True):
                file = TokenFile(path, shared)
                lengths = file.lengths.astype("int64")
                starts = before + np.cumsum(lengths) - lengths
                for at in range(0, len(file), 500):
                    end = min(at + 500, len(file))
                    ids = [file[i].tobytes() for i in range(at, end)]
                    yield pd.DataFrame({"doc_id": file.doc_ids[at:end], "start": starts[at:end], "n_tokens": lengths[at:end], "ids": ids})

    count = max(1, manifest.count())
    return files.repartition(count, "path").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
