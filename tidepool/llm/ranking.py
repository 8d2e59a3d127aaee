"""Rank all documents for each of some short texts by their shared terms, one term at a time.

Documents are read once: what they hold of the terms asked for is stored, and the numbers of documents with each term are
counted from that. Tasks then rank blocks of documents. For each item, its terms are taken from the rarest on, and every document
with one gets an accumulator, until what the remaining terms can add at most is below the ``k``-th best partial score. From
then on no document without an accumulator can be among the best, so the remaining terms only update those that have
one, exactly. The best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ASCII characters other than letters and digits part terms; A to Z count as a to z.
LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Bytes of a text that are cut into terms at once.
PIECE = 1 << 20


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of ``text`` in UTF-8, in lists of bounded size."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


class Ranker:
    """The ``k`` best documents for each of ``items``, over blocks of documents.

    ``items`` hold (term, weight times repeats) with the rarest term first.
    """

    def __init__(self, items: list[list[tuple[int, int]]], terms: int, k: int):
        self.items, self.terms, self.k = items, terms, k
        self.docs = [np.zeros(0, "int64") for _ in items]
        self.scores = [np.zeros(0, "int64") for _ in items]

    def add(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, gain: np.ndarray) -> None:
        """Rank a block: ``ids`` of its documents, and for each document and term in it, what one unit of weight adds."""
        order = np.argsort(term, kind="stable")
        owner, gain = owner[order], gain[order]
        borders = np.searchsorted(term[order], np.arange(self.terms + 1))
        present = np.flatnonzero(np.diff(borders))
        highest = np.zeros(self.terms, "int64")
        if len(present):
            highest[present] = np.maximum.reduceat(gain, borders[present])
        for item, asked in enumerate(self.items):
            score, held = np.zeros(len(ids), "int64"), np.zeros(len(ids), bool)
            enough = self.scores[item][-1] if len(self.scores[item]) == self.k else 0
            left = sum(weight * int(highest[t]) for t, weight in asked)
            for t, weight in asked:
                found, more = owner[borders[t] : borders[t + 1]], gain[borders[t] : borders[t + 1]] * weight
                if left >= enough:
                    held[found] = True
                    score[found] += more
                    if len(ids) > self.k:
                        enough = max(enough, np.partition(score, -self.k)[-self.k])
                else:
                    old = held[found]
                    score[found[old]] += more[old]
                left -= weight * int(highest[t])
            good = np.flatnonzero(score > 0)
            self.keep(item, ids[good], score[good])

    def keep(self, item: int, ids: np.ndarray, score: np.ndarray) -> None:
        ids, score = np.append(self.docs[item], ids), np.append(self.scores[item], score)
        best = np.lexsort((ids, -score))[: self.k]
        self.docs[item], self.scores[item] = ids[best], score[best]

    def table(self) -> pd.DataFrame:
        sizes = [len(x) for x in self.docs]
        return pd.DataFrame({"item": np.repeat(np.arange(len(sizes)), sizes), "doc_id": np.concatenate(self.docs), "score": np.concatenate(self.scores)})


def stored_terms(docs: DataFrame, vocabulary: dict[bytes, int], folder: str) -> DataFrame:
    """doc_id, n (all terms of the text), and the numbers and counts of those in ``vocabulary``, stored in ``folder``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, counts = 0, Counter()
                for words in terms_of(text):
                    n += len(words)
                    counts.update(map(number, words))
                counts.pop(None, None)
                rows.append((n, np.fromiter(counts.keys(), "<i4").tobytes(), np.fromiter(counts.values(), "<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(doc_id=batch["doc_id"].to_numpy())

    schema = "doc_id long, n long, terms binary, counts binary"
    docs.mapInPandas(count, schema).write.parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def documents_with_term(stored: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the numbered terms."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(terms, "int64")
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=terms)
        yield pd.DataFrame({"term": np.flatnonzero(held), "n": held[held > 0]})

    counted = stored.select("terms").mapInPandas(tally, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(terms, "int64")
    out[counted["term"]] = counted["n"]
    return out


def ranked_documents(
    docs: DataFrame, items: DataFrame, folder: str, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", batch_bytes: int = 16 << 20,
) -> DataFrame:
    """item_id, rank, doc_id, score: for each row of ``items``, the ``k`` documents with the highest scores above 0.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z lower-cased. With N documents that have terms, L terms in
    all, n in the document, df documents with the term and tf of it in this one, its weight is w = floor(1000 ln((2N + 2) / (2df + 1))),
    m = 75 + 25 n N div L, and each occurrence in the item adds w (10^9 tf div (1000 tf + 12 m)), in 64-bit integers. Equal scores go by the smaller doc_id.

    Null and empty texts have no terms. Documents without an id take no part. Repeated documents take a place each; repeated items count once.
    Other columns are ignored; an empty table gives no rows. Long texts are read in pieces. Items are sent to all tasks, about
    ``batch_bytes`` of their text at a time; each batch reads the documents again. ``folder`` takes the stored terms.
    """
    spark = docs.sparkSession
    kind = items.schema[item_col].dataType.simpleString()
    texts = items.select(F.col(item_col).alias("item_id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text")).distinct()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    batches = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // batch_bytes)
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for batch in range(batches):
        some = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == batch).collect()
        found = found.unionByName(_ranked(rows, some, f"{folder}/terms-{batch}", k, kind))
    return found


def _ranked(docs: DataFrame, items: list, folder: str, k: int, kind: str) -> DataFrame:
    spark = docs.sparkSession
    asked = [Counter(word for words in terms_of(row["text"]) for word in words) for row in items]
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*asked)))}
    stored = stored_terms(docs, vocabulary, folder)
    count, total = stored.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = documents_with_term(stored, len(vocabulary))
    weights = [math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in held.tolist()]
    numbered = [[(vocabulary[word], n) for word, n in item.items()] for item in asked]
    rarest_first = [sorted(((t, weights[t] * n) for t, n in item), key=lambda x: (held[x[0]], x[0])) for item in numbered]
    shared = spark.sparkContext.broadcast(rarest_first)
    terms = len(vocabulary)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranker = Ranker(shared.value, terms, k)
        for batch in batches:
            term, tf = (np.frombuffer(b"".join(batch[name]), "<i4").astype("int64") for name in ("terms", "counts"))
            owner = np.repeat(np.arange(len(batch)), batch["terms"].map(len) // 4)
            m = 75 + 25 * batch["n"].to_numpy() * count // total
            ranker.add(batch["doc_id"].to_numpy(), owner, term, 10**9 * tf // (1000 * tf + 12 * m[owner]))
        if len(ranker.items):
            yield ranker.table()

    best = stored.mapInPandas(rank, "item int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(number, row["item_id"]) for number, row in enumerate(items)], f"item int, item_id {kind}")
    return best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
