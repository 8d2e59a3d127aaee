"""Find passages of benchmark items in documents, with a bounded number of edits.

An item of n characters that occurs in a text with at most k edits shares at least n - q + 1 - k q of its character
q-grams with it, and they lie within k + 1 neighbouring diagonals (text position minus item position). So
shared q-grams are counted in overlapping bands of diagonals, bands with fewer are dropped without loss, and the rest
are verified by alignment within the band.

Case, punctuation and the width of gaps don't count: both sides are compared as lower-case letters and digits
with single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 10
GAP = 0x20
#: Characters from here on, mostly ideographs, have no case and are kept as they are.
CASELESS = 0x3000
FILTER_BITS = 22
#: Shared q-grams that are counted at a time. Runs of one letter share very many.
COUNTED = 500_000
MATCHES = "doc_id long, item_id long, start long, end long, edits int"


@cache
def _folded() -> np.ndarray:
    """The compared form of each character below CASELESS."""
    forms = np.full(CASELESS, GAP, "uint32")
    for code in range(CASELESS):
        if chr(code).isalnum():
            low = chr(code).lower()
            forms[code] = ord(low) if len(low) == 1 else code
    return forms


def plain(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The compared characters of ``text`` and the position of each in it."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "uint32")
    codes = np.where(codes < CASELESS, _folded()[np.minimum(codes, CASELESS - 1)], codes)
    gap = codes == GAP
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    at = np.flatnonzero(keep)
    return codes[at], at


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash for each run of Q characters."""
    if len(codes) < Q:
        return np.zeros(0, "uint64")
    step = np.uint64(0x9E3779B97F4A7C15)
    two = codes[:-1] * step + codes[1:]
    four = two[:-2] * np.uint64(0xD6E8FEB86659FD93) + two[2:]
    eight = (four[:-4] ^ (four[:-4] >> np.uint64(29))) * step + four[4:]
    return ((eight[:-2] ^ (eight[:-2] >> np.uint64(32))) * step + two[8:]) * step


def align(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``window``, and how far the part's end lies beyond the item's length.

    The part may start at any of the first ``len(window) - len(item) + 1`` characters: only these diagonals are computed.
    """
    width = len(window) - len(item) + 1
    steps = np.arange(width)
    row = np.zeros(width, "int64")
    for i, code in enumerate(item):
        change = row + (window[i : i + width] != code)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - steps) + steps
    best = int(row.argmin())
    return int(row[best]), best


class ItemIndex:
    """Q-grams of benchmark items, with each item's edit budget and the q-grams it must share."""

    def __init__(self, ids: list[int], texts: list[str], edit_rate: float):
        kept = [(i, codes) for i, codes in zip(ids, (plain(text.strip())[0] for text in texts), strict=True) if len(codes) >= Q]
        self.ids, self.items = [i for i, _ in kept], [codes for _, codes in kept]
        sizes = np.array([len(codes) for codes in self.items], "int64")
        self.edits = np.minimum((sizes * edit_rate).astype("int64"), (sizes - Q) // Q)
        self.shared = sizes - Q + 1 - self.edits * Q
        hashes = np.concatenate([gram_hashes(codes) for codes in self.items] or [np.zeros(0, "uint64")])
        order = np.argsort(hashes, kind="stable")
        self.grams, first = np.unique(hashes[order], return_index=True)
        self.bounds = np.append(first, len(order))
        self.item = np.repeat(np.arange(len(sizes)), sizes - Q + 1)[order]
        self.place = np.concatenate([np.arange(n - Q + 1) for n in sizes] or [np.zeros(0, "int64")])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def bands(self, at: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each item's bands of diagonals that share q-grams with a text, and how many, given the text's known q-grams and where they lie."""
        uses = self.bounds[place + 1] - self.bounds[place]
        total = np.cumsum(uses)
        cuts = np.unique(np.searchsorted(total, np.arange(COUNTED, total[-1], COUNTED))) if len(total) else []
        keys, counts = np.zeros(0, "int64"), np.zeros(0, "int64")
        for a, p, n in zip(np.split(at, cuts), np.split(place, cuts), np.split(uses, cuts), strict=True):
            entry = np.repeat(self.bounds[p] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item, diagonal = self.item[entry], np.repeat(a, n) - self.place[entry]
            band = (diagonal + (1 << 32)) // (self.edits[item] + 1)
            new, found = np.unique(np.concatenate([item << 34 | band, item << 34 | band - 1]), return_counts=True)  # two spans wide, overlapping by one
            keys, index = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(index, np.concatenate([counts, found]), len(keys)).astype("int64")
        return keys, counts

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of each passage of ``text`` that is an item within its edit budget."""
        codes, origin = plain(text)
        grams = gram_hashes(codes)
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - FILTER_BITS)])
        if not len(at) or not len(self.grams):
            return []
        place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[place] == grams[at]
        at, place = at[same], place[same]
        keys, counts = self.bands(at, place)
        keys = keys[counts >= self.shared[keys >> 34]]
        found, last, reach = [], -1, 0  # reach: the end of the last passage, in compared characters
        for i, b in zip((keys >> 34).tolist(), (keys & (1 << 34) - 1).tolist(), strict=True):
            k, size = int(self.edits[i]), len(self.items[i])
            low = b * (k + 1) - (1 << 32) - k
            if i == last and low + k + 2 * (k + 1) <= reach:
                continue  # the passage found before covers this band
            lead, width = max(0, -low), 2 * (k + 1) + 2 * k
            window = np.full(size + width, -1, "int64")
            piece = codes[low + lead : low + size + width]
            window[lead : lead + len(piece)] = piece
            edits, over = align(self.items[i], window)
            if edits > k:
                continue
            end = low + size + over
            back = np.append(window[: size + over][::-1], np.full(max(0, 2 * k + 1 - over), -1))
            start = end - size - align(self.items[i][::-1], back[: size + 2 * k + 1])[1]
            start, end = max(0, start), min(end, len(codes))
            if i == last and start < reach - k:  # the same passage, seen from the next band
                if edits >= found[-1][3]:
                    continue
                found.pop()
            found.append((self.ids[i], int(origin[start]), int(origin[end - 1]) + 1, edits))
            last, reach = i, end
        return found


def find_passages(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08, block_chars: int = 5_000_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """doc_id, item_id, start, end, edits of every passage of ``docs`` that repeats an item of ``benchmark`` (item_id, text).

    start and end are character positions in the document. A passage may differ by ``edit_rate`` edits per character
    of the item, fewer in items under about 40 characters. Items below 10 compared characters, and null ones, match nothing.
    Null or empty documents have no passages; repeated rows repeat theirs; other columns are ignored. The benchmark is
    sent to the tasks in blocks of about ``block_chars`` characters, one pass over ``docs`` each.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    found = spark.createDataFrame([], MATCHES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        index = spark.sparkContext.broadcast(ItemIndex(part["item_id"].tolist(), part["text"].tolist(), edit_rate))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(d, *match) for d, text in zip(batch["doc_id"], batch["text"], strict=True) for match in index.value.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        found = found.unionByName(rows.mapInPandas(search, MATCHES))
    return found
