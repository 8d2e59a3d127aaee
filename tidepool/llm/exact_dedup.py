"""Exact deduplication through an extendible-hash index kept in shared files.

Texts are equal when identical after deleting white space. Each distinct text is one index entry
under a 64-bit address. The directory maps the leading address bits to buckets: a bucket that
holds too many entries is split by one more bit, as often as needed, so bucket files stay of
similar size while the directory doubles. One task owns the bucket files of a range of addresses and
chains the entries of texts that share an address; texts are told apart by their bytes.

Copies are counted while the texts are grouped, before they are exchanged, so a text that
fills a third of the table reaches its owner once per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _texts(docs: DataFrame, id_col: str, text_col: str, address_bits: int) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.regexp_replace(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("chars"), content.alias("content"))
    address = F.shiftrightunsigned(F.xxhash64("content"), 64 - address_bits) if address_bits < 64 else F.xxhash64("content")
    return rows.withColumn("address", F.shiftleft(address, 64 - address_bits) if address_bits < 64 else address)


def _cell(address: Column, bits: int) -> Column:
    return F.shiftrightunsigned(address, 64 - bits)


def directory_bits(entries: int, bucket_entries: int) -> int:
    """Address bits of the directory: it doubles with the index and has 4 to 8 cells for each full bucket."""
    return min(62, max(2, (entries // bucket_entries).bit_length() + 2))


def directory(entries: DataFrame, bucket_entries: int, bits: int) -> DataFrame:
    """cell, depth, bucket: each cell of leading address bits with the bucket that holds it.

    A bucket is the shortest prefix of the cell with at most ``bucket_entries`` entries; a cell
    that is overfull at the last bit stays one bucket, however large.
    """
    cells = entries.groupBy(_cell(F.col("address"), bits).alias("cell")).agg(F.count("*").alias("n"))
    splits = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    splits = splits.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    fitting = splits.groupBy("depth", "prefix").agg(F.sum("n").alias("n")).where(
        (F.col("n") <= bucket_entries) | (F.col("depth") == bits)
    )
    found = splits.drop("n").join(fitting.drop("n"), ["depth", "prefix"])
    best = found.groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("at"))
    name = F.concat_ws("-", F.col("at.depth"), F.col("at.prefix"))
    return best.select("cell", F.col("at.depth").alias("depth"), name.alias("bucket"))


def build_index(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
    bucket_entries: int = 100_000, address_bits: int = 64,
) -> DataFrame:
    """Write the index of all texts under ``folder`` and return it.

    One row per address: bucket, address, chain of (text_sha256, keep_id, group_size). Of equal
    texts the longest original stays, then the smallest id.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_col, text_col, address_bits)
    longest = F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id")))
    groups = texts.groupBy("address", "content").agg(F.count("*").alias("group_size"), longest.alias("best"))
    entries = groups.select(
        "address", F.sha2("content", 256).alias("text_sha256"), (-F.col("best.minus_id")).alias("keep_id"), "group_size"
    )
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    bits = directory_bits(entries.count(), bucket_entries)
    directory(entries, bucket_entries, bits).write.parquet(f"{folder}/directory")
    buckets = spark.read.parquet(f"{folder}/directory").select("cell", "bucket")
    placed = entries.withColumn("cell", _cell(F.col("address"), bits)).join(buckets, "cell").repartition("bucket")
    chains = placed.groupBy("bucket", "address").agg(
        F.collect_list(F.struct("text_sha256", "keep_id", "group_size")).alias("chain")
    )
    schema = chains.schema
    chains.write.partitionBy("bucket").parquet(f"{folder}/buckets")
    return spark.read.schema(schema).parquet(f"{folder}/buckets")


def exact_duplicates(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
    bucket_entries: int = 100_000, address_bits: int = 64,
) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of ``docs``.

    ``folder`` is a new shared folder for the index. A null text counts as empty, and empty texts
    equal each other. Repeated rows each count towards group_size and get the same result. Other
    columns of ``docs`` are ignored; an empty table gives no rows.
    """
    index = build_index(docs, folder, id_col, text_col, bucket_entries, address_bits).select("address", "chain")
    rows = _texts(docs, id_col, text_col, address_bits).select("doc_id", "address", F.sha2("content", 256).alias("text_sha256"))
    own = F.filter("chain", lambda entry: entry["text_sha256"] == F.col("text_sha256"))[0]
    found = rows.join(index, "address").select("doc_id", "text_sha256", own.alias("own"))
    return found.select(
        "doc_id", F.col("own.keep_id").alias("keep_id"), F.col("own.group_size").alias("group_size"),
        (F.col("doc_id") == F.col("own.keep_id")).alias("kept"), "text_sha256",
    )
