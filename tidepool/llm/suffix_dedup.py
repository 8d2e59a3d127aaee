"""Remove passages that repeat an earlier document, found with suffix arrays.

Every string of ``span`` bytes is dealt to a task by the smallest hash among its q-grams, so equal strings meet whatever
surrounds them. Neighbouring strings with the same smallest q-gram form one segment. Only places and hashes of segments are exchanged
at first; the texts follow for those whose q-gram two documents share. Q-grams that are common in the
whole table are counted before and passed over, so that no task gets all their segments. Strings made of nothing else
go by their own hash; for the common ones among them, every task is told the string and its smallest document. Each task merges equal
segments, and sorts the suffixes of the rest in two stages: suffixes smaller
than their successor are sorted directly, and scanning the buckets in order puts every other suffix
in place. Suffixes with a common prefix of ``span`` bytes then lie side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16
PLACE_BITS = 24
BUFFER = 3 << 19
#: A q-gram is counted in those buffers that have it so many times, which keeps the counts of rare ones out of the exchange.
COUNTED = 4
#: Bytes of segments whose suffixes are sorted at once. Segments with different q-grams share no string.
SORTED = 2 << 20
#: Stands for the smallest hash of a string whose q-grams are all common.
ALL_COMMON = np.uint64(2 ** (64 - PLACE_BITS) - 1)
#: What is kept of a hash besides the part it is dealt to. Segments that then seem to share a q-gram are told apart by their texts.
GRAM_KEPT = np.uint64(2**24 - 1)
#: What is known of a segment: hash of its q-gram, document, first byte in the document, and length.
SEGMENT = np.dtype([("gram", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("size", "<i8")])


class Common(NamedTuple):
    """Hashes of the common q-grams; and hashes, bytes and smallest documents of common strings. Both sorted by the hashes."""

    grams: np.ndarray
    strings: np.ndarray
    bytes: np.ndarray
    docs: np.ndarray


NONE_COMMON = Common(*(np.zeros(0, kind) for kind in ("uint64", "uint64", "uint8", "int64")))


def packed_rows(rows: np.ndarray) -> bytes:
    """``rows`` as byte planes, most of which compress to nothing."""
    return rows.view("uint8").reshape(len(rows), SEGMENT.itemsize).T.tobytes()


def unpacked_rows(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "uint8").reshape(SEGMENT.itemsize, -1).T).view(SEGMENT)[:, 0]


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts as they do; zeros follow the end."""
    padded = np.append(data, np.zeros(8, "uint8")).astype("uint64")
    two = padded[:-1] << np.uint64(8) | padded[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return (four[:-4] << np.uint64(32) | four[4:])[: len(data)]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes; ties beyond ``depth`` bytes may stand in any order."""
    n = len(data)
    change = np.append(data[:-1].astype("int16") - data[1:], 1)
    at = np.where(change != 0, np.arange(n), n - 1)
    following = np.minimum.accumulate(at[::-1])[::-1]  # the next place where the byte changes
    rising = np.flatnonzero(change[following] < 0)
    tops = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(depth, "uint8")), depth)
    rising = rising[np.argsort(tops[rising].view(f"S{depth}")[:, 0])]
    borders = np.searchsorted(data[rising], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, "int64")
        bucket = []
        while len(level):  # runs of one byte: each level puts one more in front
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[data[level] == byte]
        bucket = np.concatenate([*bucket, rising[borders[byte] : borders[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        first = data[before]
        later = first > byte
        before, first = before[later], first[later]
        sort = np.argsort(first, kind="stable")
        before, ends = before[sort], np.searchsorted(first[sort], np.arange(257))
        for other in np.unique(first).tolist():
            waiting[other].append(before[ends[other] : ends[other + 1]])
    return np.concatenate(order)


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``data`` at ``starts``, one after another."""
    shift = starts - np.cumsum(sizes) + sizes
    return data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position that has as many."""
    words = words_at(data)[: max(0, len(data) - 7)]
    grams = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ ((words[8:] ^ (words[8:] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9))
    return (grams ^ (grams >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def strings_at(data: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """The ``span`` bytes from each position in ``at``, one row each."""
    return np.lib.stride_tricks.sliding_window_view(data, span)[at] if len(at) else np.zeros((0, span), "uint8")


def string_hashes(data: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """A hash of the ``span`` bytes from each position in ``at``."""
    found = np.zeros(len(at), "uint64")
    if not len(at):
        return found
    words = words_at(data)
    for shift in (*range(0, span - 8, 8), span - 8):
        found = (found ^ words[at + shift]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found * np.uint64(0x94D049BB133111EB)


def places(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``values`` are in the sorted ``known``, and where there."""
    low = np.uint64(0xFFFFF)
    marked = np.zeros(int(low) + 1, bool)
    marked[known & low] = True
    maybe = np.flatnonzero(marked[values & low])  # most values end here, without a search
    at = np.searchsorted(known, values[maybe])
    found = known[np.minimum(at, len(known) - 1)] == values[maybe] if len(known) else np.zeros(0, bool)
    return maybe[found], at[found]


def smallest_grams(data: np.ndarray, sizes: np.ndarray, span: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings start in the joined texts of ``sizes``, the text of each, and its smallest q-gram hash with the place of that.

    Hashes in ``common`` count only for strings that have no others, as ``ALL_COMMON``.
    """
    if len(data) < span:
        return np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, "uint64")
    grams = gram_hashes(data)
    grams[places(grams, common)[0]] = np.uint64(2**64 - 1)
    low = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(grams), dtype="uint64")
    reach, width = 1, span - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        low, reach = np.minimum(low[:-step], low[step:]), reach + step
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(low)]
    starts = np.flatnonzero(np.arange(len(low)) + span <= np.cumsum(sizes)[owner])
    return starts, owner[starts], low[starts]


def joined_spans(docs: np.ndarray, starts: np.ndarray, groups: np.ndarray, span: int) -> pd.DataFrame:
    """doc_id, start, end of the strings at ``starts``; neighbours of one group that follow each other become one row."""
    new = np.append(True, (np.diff(groups) != 0) | (np.diff(starts) != 1))[: len(starts)]
    last = np.append(new[1:], True)[: len(starts)]
    return pd.DataFrame({"doc_id": docs[new], "start": starts[new], "end": starts[last] + span}, dtype="int64")


def segments(
    doc_ids: np.ndarray, texts: list[bytes], offsets: np.ndarray, span: int, common: Common = NONE_COMMON
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pd.DataFrame]:
    """Cut ``texts`` into segments: their SEGMENT rows, where each begins in the joined texts, and these.

    Common strings are in no segment; the last value has doc_id, start, end of those that a smaller document has too.
    """
    data = np.frombuffer(b"".join(texts), "uint8")
    sizes = np.array([len(text) for text in texts])
    shift = offsets - np.cumsum(sizes) + sizes  # from a place in the joined texts to that in the document
    starts, owner, low = smallest_grams(data, sizes, span, common.grams)
    bare = low >> np.uint64(PLACE_BITS) == ALL_COMMON
    single, whose = starts[bare], owner[bare]
    names = string_hashes(data, single, span)
    known, at = places(names, common.strings)
    same = (common.bytes.reshape(-1, span)[at] == strings_at(data, single[known], span)).all(axis=1)
    known, at = known[same], at[same]
    later = common.docs[at] < doc_ids[whose[known]]
    gone = known[later]
    repeats = joined_spans(doc_ids[whose[gone]], single[gone] + shift[whose[gone]], whose[gone], span)
    rare = np.ones(len(single), bool)
    rare[known] = False
    single, whose, names = single[rare], whose[rare], names[rare]

    starts, owner, low = starts[~bare], owner[~bare], low[~bare]
    first = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (np.diff(owner) > 0))[: len(low)])
    counts = np.diff(np.append(first, len(starts)))
    at, text = np.append(starts[first], single), np.append(owner[first], whose)
    found = np.zeros(len(at), SEGMENT)
    found["gram"] = np.append(low[first], names) >> np.uint64(PLACE_BITS)
    found["size"] = np.append(counts, np.ones(len(single), "int64")) + span - 1
    found["doc"], found["start"] = doc_ids[text], at + shift[text]
    return found, at, data, repeats


def shared_rows(rows: np.ndarray) -> np.ndarray:
    """Those of ``rows`` whose q-gram is also in another document, by q-gram."""
    rows = rows[np.lexsort((rows["doc"], rows["gram"]))]
    gram, doc = rows["gram"], rows["doc"]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[: len(rows)])
    ends = np.append(first[1:], len(rows))[: len(first)]
    return rows[np.repeat(doc[first] != doc[ends - 1], ends - first)]


def slices(rows: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``rows`` and their texts, which follow each other in ``data``, about ``SORTED`` bytes at a time; no q-gram is parted."""
    begins = np.cumsum(rows["size"]) - rows["size"]
    order = np.argsort(rows["gram"], kind="stable")
    rows, begins = rows[order], begins[order]
    new = np.flatnonzero(np.append(True, rows["gram"][1:] != rows["gram"][:-1])[: len(rows)])
    filled = (np.cumsum(rows["size"]) - rows["size"])[new] // SORTED
    cuts = new[np.append(True, np.diff(filled) > 0)[: len(new)]].tolist()
    for start, end in zip(cuts, [*cuts[1:], len(rows)], strict=True):
        yield rows[start:end], gather(data, begins[start:end], rows["size"][start:end])


def repeated_spans(rows: np.ndarray, data: np.ndarray, span: int) -> pd.DataFrame:
    """doc_id, start, end of the bytes of ``rows``, whose texts follow each other in ``data``, that repeat a smaller document."""
    begins = np.cumsum(rows["size"]) - rows["size"]
    ids: dict[bytes, int] = {}
    raw = data.tobytes()
    same = np.array([ids.setdefault(raw[a : a + n], len(ids)) for a, n in zip(begins.tolist(), rows["size"].tolist(), strict=True)])
    lowest = np.full(len(ids), np.iinfo("int64").max)
    np.minimum.at(lowest, same, rows["doc"])
    sizes = np.array([len(text) for text in ids])
    joined = np.frombuffer(b"".join(ids), "uint8")
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(joined)) + span <= np.cumsum(sizes)[owner]

    ranked = suffix_order(joined, span)
    ranked = ranked[whole[ranked]]
    words, equal = words_at(joined), np.ones(max(0, len(ranked) - 1), bool)
    for shift in (*range(0, span - 8, 8), span - 8):
        equal &= words[ranked[1:] + shift] == words[ranked[:-1] + shift]
    heads = np.flatnonzero(np.append(True, ~equal))
    earliest = np.full(len(joined), np.iinfo("int64").max)
    earliest[ranked] = np.repeat(np.minimum.reduceat(lowest[owner[ranked]], heads), np.diff(np.append(heads, len(ranked))))

    counts = rows["size"] - span + 1
    instance = np.repeat(np.arange(len(rows)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    covered = np.flatnonzero(earliest[(np.cumsum(sizes) - sizes)[same][instance] + place] < rows["doc"][instance])
    instance, place = instance[covered], place[covered]
    return joined_spans(rows["doc"][instance], rows["start"][instance] + place, instance, span)


def buffers(batches: Iterator[pd.DataFrame], span: int) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Documents, texts and first bytes of pieces of the texts, about ``BUFFER`` bytes at a time; no string is cut."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            text = text.encode("utf-8", "surrogatepass")
            for at in range(0, max(1, len(text) - span + 1), BUFFER):
                held.append((doc_id, text[at : at + BUFFER + span - 1], at))
                size += len(held[-1][1])
                if size >= BUFFER:
                    ids, texts, offsets = zip(*held, strict=True)
                    yield np.array(ids), list(texts), np.array(offsets)
                    held, size = [], 0
    if held:
        ids, texts, offsets = zip(*held, strict=True)
        yield np.array(ids), list(texts), np.array(offsets)


def find_common(docs: DataFrame, span: int, least: int) -> Common:
    """The q-grams that ``docs`` have ``least`` times or more, and the strings of such q-grams that they have as often."""

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts, _ in buffers(batches, span):
            grams = gram_hashes(np.frombuffer(b"".join(texts), "uint8"))
            slot = (grams & np.uint64(0x3FFFFF)).astype("int64")
            often = np.bincount(slot, minlength=1 << 22) >= COUNTED
            found, n = np.unique(grams[often[slot]], return_counts=True)
            yield pd.DataFrame({"gram": found[n >= COUNTED].view("int64"), "n": n[n >= COUNTED]})

    counted = docs.mapInPandas(count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = np.sort(counted.where(F.col("n") >= least).select("gram").toArrow()["gram"].to_numpy().view("uint64"))
    if not len(grams):
        return NONE_COMMON
    shared = docs.sparkSession.sparkContext.broadcast(grams)

    def count_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts, _ in buffers(batches, span):
            data = np.frombuffer(b"".join(texts), "uint8")
            starts, owner, low = smallest_grams(data, np.array([len(text) for text in texts]), span, shared.value)
            bare = low >> np.uint64(PLACE_BITS) == ALL_COMMON
            if bare.any():
                strings = np.ascontiguousarray(strings_at(data, starts[bare], span)).view(f"V{span}")[:, 0]
                found, first, same, n = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
                lowest = np.full(len(found), np.iinfo("int64").max)
                np.minimum.at(lowest, same, ids[owner[bare]])
                names = string_hashes(data, starts[bare][first], span).view("int64")
                yield pd.DataFrame({"name": names, "string": [x.tobytes() for x in found], "n": n, "doc": lowest})

    strings = docs.mapInPandas(count_strings, "name long, string binary, n long, doc long").groupBy("name", "string")
    often = strings.agg(F.sum("n").alias("n"), F.min("doc").alias("doc")).where(F.col("n") >= least).toPandas()
    names = often["name"].to_numpy("int64").view("uint64")
    order = np.argsort(names)
    known = np.frombuffer(b"".join(often["string"].iloc[order]), "uint8")
    return Common(grams, names[order], known, often["doc"].to_numpy("int64")[order])


def find_repeats(docs: DataFrame, span: int, part_bytes: int, common: int) -> DataFrame:
    """doc_id, start, end of bytes in strings of ``span`` bytes that also start in a smaller document; they may overlap."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // part_bytes))
    shared = docs.sparkSession.sparkContext.broadcast(find_common(docs, span, max(common, total // 1_000_000)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3)
        for ids, texts, offsets in buffers(batches, span):
            found, *_, repeats = segments(ids, texts, offsets, span, shared.value)
            part = (found["gram"] % np.uint64(parts)).astype("int64")
            found["gram"] = found["gram"] // np.uint64(parts) & GRAM_KEPT
            order = np.argsort(part, kind="stable")
            keys, first = np.unique(part[order], return_index=True)
            groups = np.split(order, first[1:]) if len(keys) else []
            yield pd.DataFrame({"part": keys, "rows": [packer.compress(packed_rows(found[g])) for g in groups], "known": False})
            if len(repeats):  # found already: any task can pass them on
                yield pd.DataFrame({"part": [int(repeats["doc_id"].sum() % parts)], "rows": [packer.compress(repeats.to_numpy().tobytes())], "known": True})

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Segments whose q-gram two documents share; and, without a q-gram, repeats that are known."""
        unpack = zstandard.ZstdDecompressor().decompress
        blobs: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, rows, known in batch.itertuples(index=False):
                if known:
                    spans = np.frombuffer(unpack(rows), "int64").reshape(-1, 3)
                    yield pd.DataFrame({"doc_id": spans[:, 0], "gram": -1, "start": spans[:, 1], "size": spans[:, 2] - spans[:, 1]})
                else:
                    blobs.setdefault(part, []).append(rows)
        for part, held in blobs.items():
            rows = shared_rows(np.concatenate([unpacked_rows(unpack(x)) for x in held]))
            yield pd.DataFrame({"doc_id": rows["doc"], "gram": rows["gram"].astype("int64") * parts + part, "start": rows["start"], "size": rows["size"]})

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The shared segments with their texts, by part."""
        packer = zstandard.ZstdCompressor(level=3)

        def packed(rows: np.ndarray, texts: list[bytes]) -> pd.DataFrame:
            data = np.frombuffer(b"".join(texts), "uint8")
            begins = np.cumsum(rows["size"]) - rows["size"]
            part = (rows["gram"] % np.uint64(parts)).astype("int64")
            order = np.argsort(part, kind="stable")
            keys, first = np.unique(part[order], return_index=True)
            groups = np.split(order, first[1:])
            return pd.DataFrame({
                "part": keys, "rows": [packer.compress(packed_rows(rows[g])) for g in groups],
                "data": [packer.compress(gather(data, begins[g], rows["size"][g]).tobytes()) for g in groups],
            })

        held, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text, grams, starts, sizes in batch[["doc_id", "text", "grams", "starts", "sizes"]].itertuples(index=False):
                known = grams < 0
                if known.any():
                    spans = np.stack([np.full(known.sum(), doc_id), starts[known], starts[known] + sizes[known]], axis=1)
                    yield pd.DataFrame({"part": [int(doc_id % parts)], "rows": [packer.compress(spans.astype("int64").tobytes())], "data": [None]})
                text = text.encode("utf-8", "surrogatepass")
                inside = ~known & (starts + sizes <= len(text))
                for at in np.array_split(np.flatnonzero(inside), 1 + int(sizes[inside].sum()) // (4 * BUFFER)):
                    if not len(at):
                        continue
                    rows = np.zeros(len(at), SEGMENT)
                    rows["gram"], rows["doc"], rows["start"], rows["size"] = grams[at], doc_id, starts[at], sizes[at]
                    held.append(rows)
                    texts += [text[i : i + n] for i, n in zip(starts[at].tolist(), sizes[at].tolist(), strict=True)]
                    size += int(sizes[at].sum())
                    if size >= 4 * BUFFER:
                        yield packed(np.concatenate(held), texts)
                        held, texts, size = [], [], 0
        if held:
            yield packed(np.concatenate(held), texts)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        blobs: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for part, *blob in batch.itertuples(index=False):
                if blob[1] is None:
                    yield pd.DataFrame(np.frombuffer(unpack(blob[0]), "int64").reshape(-1, 3), columns=["doc_id", "start", "end"])
                else:
                    blobs.setdefault(part, []).append(tuple(blob))
        for held in blobs.values():
            rows = np.concatenate([unpacked_rows(unpack(x)) for x, _ in held])
            data = np.frombuffer(b"".join(unpack(x) for _, x in held), "uint8")
            held.clear()
            for some, texts in slices(rows, data):
                yield repeated_spans(some, texts, span)

    dealt = docs.mapInPandas(deal, "part long, rows binary, known boolean").repartition(parts, "part")
    matched = dealt.mapInPandas(match, "doc_id long, gram long, start long, size long").groupBy("doc_id").agg(
        *[F.collect_list(name).alias(f"{name}s") for name in ("gram", "start", "size")]
    )
    sent = docs.join(matched, "doc_id").mapInPandas(send, "part long, rows binary, data binary").repartition(parts, "part")
    return sent.mapInPandas(search, "doc_id long, start long, end long")


def remove_repeats(
    docs: DataFrame, span: int = 50, part_bytes: int = 8 << 20, id_col: str = "doc_id", text_col: str = "text", common: int = 5_000
) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_text (binary) for every row of ``docs``.

    A byte goes if a string of ``span`` bytes (at least 16) over it also starts in a document with a smaller id. Strings are judged on
    the input, as UTF-8, and never cross documents. Null texts count as empty. Repeated rows share an id, so they
    don't remove each other. Rows without an id are left out. Other columns are ignored; an empty table gives no rows. Long texts are
    searched in pieces that overlap.
    Strings found ``common`` times or more (in large tables, once in a million bytes) are looked up where they stand
    instead of being sent to one task, which doesn't change the result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    found = find_repeats(rows, span, part_bytes, common).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, starts, ends in batch[["doc_id", "text", "starts", "ends"]].itertuples(index=False):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), "uint8")
                depth = np.zeros(len(data) + 1, "int64")
                if starts is not None:
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, ends, -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"])

    return rows.join(found, "doc_id", "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary")
