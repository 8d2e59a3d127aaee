"""Framing raw HTTP body chunks into CRLF-terminated feed records.

Each connection's bytes are the concatenation of its chunks in ``chunk_no`` order; a record ends
at every CR LF, also when the pair, or a multi-byte character, straddles two chunks.

Bytes are handled as ISO-8859-1 text, which maps every byte to one character and back, so CR LF
can be found with string functions and no byte is ever split. Chunks are cut at the CR LF pairs
they contain; a running total of those cuts numbers the pieces, and the pieces sharing a number
are one candidate record, glued in chunk order. A pair straddling two chunks shows up inside the
glued candidate, which is cut again. Only whole records are decoded as UTF-8, with invalid bytes
replaced by U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequence import running_total

_CRLF = "\r\n"
_BYTES_AS_TEXT = "ISO-8859-1"
_BLANK_CHARS = " \t\r\n"


def frame_records(chunks: DataFrame) -> DataFrame:
    """One row per non-blank record: conn_id, record_no (0-based among kept records), record, terminated."""
    text = chunks.select("conn_id", "chunk_no", F.decode("body", _BYTES_AS_TEXT).alias("_s"))
    pieces = text.withColumn("_pieces", F.split("_s", _CRLF, -1)).drop("_s")
    cuts = F.size("_pieces") - 1
    numbered = running_total(pieces, ["conn_id"], "chunk_no", cuts, "_cuts_before", total_col="_cuts_total")
    fragments = numbered.select(
        "conn_id", "chunk_no", "_cuts_before", "_cuts_total", F.posexplode("_pieces").alias("_j", "_frag")
    ).withColumn("_candidate", F.col("_cuts_before") + F.col("_j"))
    glued = fragments.groupBy("conn_id", "_candidate").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("chunk_no", "_frag"))), lambda x: x["_frag"]), ""
        ).alias("_glued"),
        F.first("_cuts_total").alias("_cuts_total"),
    )
    # A CR LF straddling two chunks sits inside a glued candidate: cut it again there.
    parts = glued.select(
        "conn_id",
        "_candidate",
        (F.col("_candidate") == F.col("_cuts_total")).alias("_last_candidate"),
        F.split("_glued", _CRLF, -1).alias("_parts"),
    )
    records = parts.select(
        "conn_id",
        "_candidate",
        F.posexplode("_parts").alias("_sub", "_latin"),
        (F.size("_parts") - 1).alias("_last_sub"),
        "_last_candidate",
    ).select(
        "conn_id",
        "_candidate",
        "_sub",
        F.make_valid_utf8(F.encode("_latin", _BYTES_AS_TEXT).cast("string")).alias("record"),
        (~(F.col("_last_candidate") & (F.col("_sub") == F.col("_last_sub")))).alias("terminated"),
    )
    kept = records.where(F.trim("record", F.lit(_BLANK_CHARS)) != "")
    # Number kept records per connection: candidates are dense positions, so a running total of
    # kept sub-records per candidate gives each candidate's first record number.
    per_candidate = kept.groupBy("conn_id", "_candidate").agg(
        F.array_sort(F.collect_list(F.struct("_sub", "record", "terminated"))).alias("_subs")
    )
    based = running_total(per_candidate, ["conn_id"], "_candidate", F.size("_subs"), "_base")
    return based.select(
        "conn_id", "_base", F.posexplode("_subs").alias("_k", "_rec")
    ).select(
        "conn_id",
        (F.col("_base") + F.col("_k")).cast("int").alias("record_no"),
        F.col("_rec.record").alias("record"),
        F.col("_rec.terminated").alias("terminated"),
    )
