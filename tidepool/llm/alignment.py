"""Align the tokens that two tokenizers give for the same texts, and count linked ids over all documents.

The ends of both token sequences, in bytes, cut a text into groups wherever they meet. Most groups are one token of each side, so both
sequences mostly agree at a fixed shift of their indexes. The ends are compared along that diagonal in stretches that double as long as all
agree and halve when one doesn't, which jumps over one-to-one groups. An irregular group is walked token by token, and gives the new shift.
Both sides end a token with each word, so no group crosses words: groups and links are found once for each new word and kept with it.

Documents are encoded once; their links are stored with them as counts of id pairs. Counting pairs, and looking the
counts up for each document, read that table. Frequent pairs are looked up in a table of bounded size that all tasks get, the
others by a join, so no pair sends all its documents to one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import WordCache, load_tokenizer, spaced_words

#: A pair of ids is one number: the first id, then this many bits for the second.
ID_BITS = 20
#: Pairs held in a task before their counts are passed on, and links of a group listed one by one.
HELD_PAIRS, LISTED = 4_000_000, 4_096
#: Words that are looked up at once, of one long text or of many short ones.
WORDS = 1 << 16


class Groups(NamedTuple):
    """Where groups begin: one-to-one stretches as (first a, first b, groups), irregular groups as (a, end of a, b, end of b)."""

    stretches: list[tuple[int, int, int]]
    irregular: list[tuple[int, int, int, int]]

    def bounds(self) -> np.ndarray:
        """All groups in order, as rows (a, end of a, b, end of b)."""
        first_a, first_b, sizes = np.array(self.stretches, "int64").reshape(-1, 3).T
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        a, b = np.repeat(first_a, sizes) + place, np.repeat(first_b, sizes) + place
        rows = np.concatenate([np.stack([a, a + 1, b, b + 1], 1), np.array(self.irregular, "int64").reshape(-1, 4)])
        return rows[np.argsort(rows[:, 0])]


def aligned(a: list[int], b: list[int]) -> Groups:
    """Groups of two rising lists of token ends with the same last end."""
    stretches, irregular = [], []
    i = j = 0
    size = len(a)
    while i < size:
        start, step = i, 1
        while a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, step * 2
            if i >= size:
                stretches.append((start, j - i + start, size - start))
                return Groups(stretches, irregular)
        while step > 1:  # the first difference lies in this stretch
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i > start:
            stretches.append((start, j - i + start, i - start))
        if i < size:
            first_a, first_b = i, j
            end_a, end_b = a[i], b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = a[i]
                else:
                    j += 1
                    end_b = b[j]
            i, j = i + 1, j + 1
            irregular.append((first_a, i, first_b, j))
    return Groups(stretches, irregular)


def summed(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``pairs`` in order, and the sum of ``links`` for each."""
    order = np.argsort(pairs, kind="stable")
    pairs, links = pairs[order], links[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[first], np.add.reduceat(links, first) if len(first) else links


def linked_pairs(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each group in order its pairs of ids: the group's number, the pair, and how many links it stands for.

    Large groups are crossed by their distinct ids.
    """
    a, b = a.astype("int64") << ID_BITS, b.astype("int64")
    wide, high = bounds[:, 1] - bounds[:, 0], bounds[:, 3] - bounds[:, 2]
    sizes = np.where(wide * high <= LISTED, wide * high, 0)
    owners = np.repeat(np.arange(len(bounds)), sizes)
    place, high = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes), high[owners]
    pairs = a[bounds[owners, 0] + place // high] | b[bounds[owners, 2] + place % high]
    links = np.ones(len(pairs), "int64")
    large = np.flatnonzero(sizes == 0)
    if not len(large):
        return owners, pairs, links
    found = [(owners, pairs, links)]
    for group in large.tolist():
        a0, a1, b0, b1 = bounds[group]
        (x, nx), (y, ny) = np.unique(a[a0:a1], return_counts=True), np.unique(b[b0:b1], return_counts=True)
        found.append((np.full(len(x) * len(y), group), (x[:, None] | y).ravel(), (nx[:, None] * ny).ravel()))
    owners, pairs, links = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(owners, kind="stable")
    return owners[order], pairs[order], links[order]


def id_table(ids: int, marks: str) -> np.ndarray:
    """Each id in decimal digits with each of ``marks`` behind it, as rows of bytes that end in zeros."""
    rows = np.array([f"{i}{mark}" for mark in marks for i in range(ids)], "S")
    return rows.view("uint8").reshape(len(rows), -1)


def spelled_groups(a: np.ndarray, b: np.ndarray, bounds: np.ndarray, table_a: np.ndarray, table_b: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3;``: the ids of each group, in order. The tables are those of ``id_table`` for the marks "|," and ";,"."""
    places, shown = [], []
    for ids, table, last in ((a, table_a, 1), (b, table_b, 3)):
        ends = np.zeros(len(ids), bool)  # all but the last id of a group have a comma
        ends[bounds[:, last] - 1] = True
        places.append(np.cumsum(ends) - ends)
        shown.append(table[ids + (len(table) // 2) * ~ends])
    sizes = [np.bincount(place) for place in places]
    before = np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])
    out = np.zeros((len(a) + len(b), max(x.shape[1] for x in shown)), "uint8")
    for ids, place, shift in zip(shown, places, before, strict=True):
        out[np.arange(len(ids)) + shift[place], : ids.shape[1]] = ids
    return out[out != 0].tobytes()


def byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


def token_bytes(path: str) -> tuple[list[bytes], object]:
    """The bytes of each id of a tokenizer file (.json: byte-level; .model: pieces), and its tokenizer."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], model
    tokenizer = load_tokenizer(path)
    tokenizer.encode_special_tokens = True
    letters = byte_letters()
    spelled = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        spelled[number] = bytes(letters[x] for x in token) if all(x in letters for x in token) else token.encode()
    return spelled, tokenizer


#: A word's groups as ``spelled_groups`` writes them (None if one side doesn't spell the word), its pairs with their links, n_a, n_b and n_groups.
Aligned = tuple[bytes | None, bytes, int, int, int]


class Encoder:
    """Groups and links of both tokenizers' ids for whole texts, from those of their words, which are kept."""

    def __init__(self, path_a: str, path_b: str):
        (self.bytes_a, self.a), (self.bytes_b, self.b) = token_bytes(path_a), token_bytes(path_b)
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in spelled]) for spelled in (self.bytes_a, self.bytes_b))
        self.tables = id_table(len(self.bytes_a), "|,"), id_table(len(self.bytes_b), ";,")
        self.cache = WordCache(self.encode)

    def encode(self, words: list[str]) -> list[Aligned]:
        """The groups of each word. Words that end in white space, and all if one isn't spelled back exactly, are encoded one by one."""
        spelled = [word.encode("utf-8", "surrogatepass") for word in words]
        plain = [not word[-1].isspace() for word in words]
        joined = self.encode_joined([x for x, y in zip(words, plain, strict=True) if y], [x for x, y in zip(spelled, plain, strict=True) if y])
        if joined:
            found = iter(joined)
            return [next(found) if y else self.encode_word(word, data) for word, data, y in zip(words, spelled, plain, strict=True)]
        return list(map(self.encode_word, words, spelled))

    def encode_joined(self, words: list[str], spelled: list[bytes]) -> list[Aligned]:
        """``encode`` for words that don't end in white space, in one call a side; nothing if one isn't spelled back exactly."""
        if not words:
            return []
        text = "".join(words)
        return self.align(self.ids_a(text), self.b.encode(text[1:]), spelled)

    def encode_word(self, word: str, spelled: bytes) -> Aligned:
        b = self.b.encode(word[1:]) or [self.b.piece_to_id("▁")]  # the model puts no space before an empty text
        return next(iter(self.align(self.ids_a(word), b, [spelled])), (None, b"", 0, 0, 0))

    def ids_a(self, text: str) -> list[int]:
        return self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def align(self, a: list[int], b: list[int], spelled: list[bytes]) -> list[Aligned]:
        """The groups of each word from the ids of all, joined; nothing if these don't spell the words."""
        whole = b"".join(spelled)
        if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return []
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        bounds = aligned(ends_a.tolist(), ends_b.tolist()).bounds()
        groups = np.searchsorted(ends_a[bounds[:, 1] - 1], np.cumsum(list(map(len, spelled)))) + 1  # up to the end of each word
        sizes = np.diff(np.stack([bounds[groups - 1, 1], bounds[groups - 1, 3], groups]), prepend=0).tolist()
        text = spelled_groups(a, b, bounds, *self.tables)
        owners, pairs, links = linked_pairs(a, b, bounds)
        data = np.stack([pairs, links], 1).tobytes()
        cuts = np.append(0, np.flatnonzero(np.frombuffer(text, "uint8") == ord(";"))[groups - 1] + 1).tolist()
        places = np.append(0, np.searchsorted(owners, groups) * 16).tolist()
        return [(text[i:j], data[k:m], *n) for i, j, k, m, *n in zip(cuts, cuts[1:], places, places[1:], *sizes)]

    def found(self, words: list[str]) -> list[Aligned]:
        """The groups of each word, encoding those that aren't kept."""
        found = list(map(self.cache.get, words))
        if None in found:
            self.cache.learn(words)
            found = list(map(self.cache.__getitem__, words))
        return found

    def links(self, text: str | None) -> tuple:
        """n_a, n_b, n_groups, n_links and groups_sha256 of a space and ``text``, its distinct pairs, and how many links each has.

        Zeros and no pairs without text or if one side doesn't spell it.
        """
        return self.summary(spaced_words(" " + text) if text else [])

    def summary(self, words: list[str]) -> tuple:
        """``links`` of a text from its words."""
        sizes, digest, last, data = [0, 0, 0], hashlib.sha256(), b"", []
        for at in range(0, len(words), WORDS):
            spelled, pairs, *numbers = zip(*self.found(words[at : at + WORDS]), strict=True)
            if None in spelled:
                return self.summary([])
            digest.update(last)
            text = b"".join(spelled)
            digest.update(memoryview(text)[:-1])  # no semicolon after the last group
            last = text[-1:]
            sizes = [size + sum(x) for size, x in zip(sizes, numbers, strict=True)]
            data.append(b"".join(pairs))
        pairs, links = summed(*np.frombuffer(b"".join(data), "int64").reshape(-1, 2).T)
        return (*sizes, int(links.sum()), digest.hexdigest() if words else "", pairs, links)

    def all_links(self, texts: Iterator[str | None]) -> Iterator[tuple]:
        """``links`` of each text. New words of short texts are encoded together."""
        held, size = [], 0
        for text in texts:
            held.append(spaced_words(" " + text) if text else [])
            size += len(held[-1])
            if size >= WORDS:
                yield from self.held_links(held)
                held, size = [], 0
        yield from self.held_links(held)

    def held_links(self, held: list[list[str]]) -> Iterator[tuple]:
        self.cache.learn(chain.from_iterable(words for words in held if len(words) < WORDS))
        return map(self.summary, held)


def align_texts(docs: DataFrame, path_a: str, path_b: str, folder: str) -> DataFrame:
    """Encode and align all texts; one stored row each, with a row number, its distinct id pairs and their links packed."""
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, links binary"

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, pack = Encoder(path_a, path_b), zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            rows = []
            for *counts, pairs, links in encoder.all_links(batch["text"]):
                steps = np.diff(pairs, prepend=0).view("uint8").reshape(-1, 8)
                rows.append((*counts, pack(steps.T.tobytes()), pack(links.tobytes())))
            yield pd.DataFrame(rows, columns=columns).assign(doc_id=batch["doc_id"].to_numpy())

    docs.mapInPandas(align, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.schema(f"row long, {schema}").parquet(folder)


def unpacked_pairs(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), "uint8").reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("int64")[:, 0])


def pair_counts(stored: DataFrame, folder: str) -> DataFrame:
    """pair, n (documents that hold it linked), best (no pair of the same first id has more), stored in ``folder``."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def counted() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"pair": pairs, "n": n})

        for batch in batches:
            for data in batch["pairs"]:
                held.append(unpacked_pairs(data))
                size += len(held[-1])
                if size >= HELD_PAIRS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    spark = stored.sparkSession
    counts = stored.where("n_links > 0").select("pairs").mapInPandas(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.schema("pair long, n long").parquet(f"{folder}/counts").withColumn("first", F.shiftright("pair", ID_BITS))
    highest = counts.groupBy("first").agg(F.max("n").alias("most"))  # no more rows than the first tokenizer has ids
    counts.join(F.broadcast(highest), "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best")).write.parquet(f"{folder}/pairs")
    return spark.read.schema("pair long, n long, best boolean").parquet(f"{folder}/pairs")


def least_shared(counts: DataFrame, room: int) -> int:
    """The smallest power of two such that at most ``room`` pairs are in as many documents."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    total, power = 0, 64
    for row in sorted(sizes, key=lambda row: -row["power"]):
        total += row["count"]
        if total > room:
            break
        power = row["power"]
    return 1 << min(power, 62)


def linked_tokens(docs: DataFrame, path_a: str, path_b: str, folder: str, table_pairs: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256 for every row of ``docs``.

    A byte-level tokenizer file (``path_a``) encodes a space and the text, a SentencePiece model (``path_b``), which adds the space itself, the
    text. Groups are the shortest stretches of bytes that both cut alike; every token of one side in a group is linked with every one of the
    other. The count of an id pair is the number of documents that hold it linked. ``n_best`` are the links whose count is the highest of
    their first id, ``count_sum`` the sum of counts over all links, and groups_sha256 the checksum of ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one side doesn't spell back exactly, have zeros and ''. Rows without an id are left out. Repeated rows
    count as documents of their own. Other columns are ignored; an empty table gives no rows. Texts of any length are aligned whole.
    ``folder`` takes the stored links. The ``table_pairs`` most widely held pairs at most go to all tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    stored = align_texts(rows, path_a, path_b, f"{folder}/aligned")
    counts = pair_counts(stored, folder)
    least = least_shared(counts, table_pairs)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(table[name].to_numpy() for name in ("pair", "n", "best")))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n, best = shared.value
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                pairs, links = unpacked_pairs(row.pairs), np.frombuffer(zstandard.decompress(row.links), "int64")
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                at, some = at[found], links[found]
                out.append((row.row, int(some[best[at]].sum()), int((some * n[at]).sum()), pairs[~found], links[~found]))
            yield pd.DataFrame(out, columns=["row", "n_best", "count_sum", "pairs", "links"])

    looked_up = "row long, n_best long, count_sum long, pairs array<long>, links array<long>"
    stored.where("n_links > 0").select("row", "pairs", "links").mapInPandas(look_up, looked_up).write.parquet(f"{folder}/looked-up")
    partial = spark.read.schema(looked_up).parquet(f"{folder}/looked-up")
    rare = partial.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.links").alias("links"))
    others = rare.join(counts.where(F.col("n") < least), "pair").select("row", F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"), (F.col("links") * F.col("n")).alias("count_sum"))
    sums = partial.select("row", "n_best", "count_sum").unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return stored.drop("pairs", "links").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256")
