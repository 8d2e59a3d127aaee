"""WARC archives of web pages, and a normaliser that makes whole-file gzip archives seekable.

Some tools compress an archive as one gzip stream, so reading a record means inflating everything before
it. ``normalise`` inflates such a file once, writes each record again as a gzip member of its own, and
lists the members in a sidecar index. ``read_records`` then reads any record by its offset.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.files import attempt_file, open_new, open_old

CHUNK = 1 << 20
ARCHIVES = "archive string, records long"
INDEX = "archive string, position long, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_urn(page_id: int) -> str:
    """The record id of a page: its number as a UUID, so that it can be read back."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(urn: str) -> int:
    number = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 64) if number >> 63 else number


def record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, with the payload's length, and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to is not None else http + (payload or b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_urn(page_id), "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_urn(refers_to), "WARC-Profile": IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", min_payload: int = 0, level: int = 1,
    id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
) -> DataFrame:
    """Write a record for every page into archives under ``folder``, each one gzip stream; return their list.

    Of pages with equal payloads of at least ``min_payload`` bytes, the one with the smallest id is stored and
    the others refer to it. A null page counts as empty. Repeated rows of a stored page are stored repeatedly. Pages without an id
    are left out. An empty table gives no archives.

    References are found among digests. Payloads are exchanged by digest and id, so one that many pages have is spread too.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).where("page_id IS NOT NULL")
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    digests = rows.drop("payload")
    digests.write.parquet(f"{folder}/digests")
    digests = spark.read.schema(digests.schema).parquet(f"{folder}/digests")
    first = digests.where(F.col("size") >= min_payload).groupBy("sha1").agg(F.min("page_id").alias("page_id"))
    stored = rows.where(F.col("size") >= min_payload).join(first, ["sha1", "page_id"], "left_semi").unionByName(rows.where(F.col("size") < min_payload))
    revisits = digests.join(first.withColumnRenamed("page_id", "first_id"), "sha1").where(f"page_id != first_id AND size >= {min_payload}")
    described = stored.withColumn("refers_to", F.lit(None).cast("string")).unionByName(
        revisits.withColumn("refers_to", F.col("first_id").cast("string")).drop("first_id"), allowMissingColumns=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        path, count = attempt_file(f"{folder}/whole", ".warc.gz"), 0
        with open_new(path) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=level, mtime=0) as out:
            while batch is not None:
                for row in batch.itertuples(index=False):
                    digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
                    refers_to = int(row.refers_to) if isinstance(row.refers_to, str) else None
                    out.write(record(row.page_id, row.url, row.payload, row.size, digest, refers_to, date))
                count += len(batch)
                batch = next(batches, None)
        yield pd.DataFrame({"archive": [path], "records": [count]})

    described.mapInPandas(write, ARCHIVES).write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema(ARCHIVES).parquet(f"{folder}/archives")


def read_head(source: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's head, as bytes and as fields in lower case; None at the end."""
    line = source.readline()
    while line in (b"\r\n", b"\n"):
        line = source.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    lines = [line]
    while (line := source.readline()).strip():
        lines.append(line)
    fields = dict(x.decode("utf-8", "replace").split(":", 1) for x in lines[1:] if b":" in x)
    return b"".join(lines) + b"\r\n", {name.strip().lower(): value.strip() for name, value in fields.items()}


def copy_members(source: BinaryIO, out: BinaryIO, level: int) -> Iterator[tuple[int, int]]:
    """Write each record of ``source`` to ``out`` as a gzip member; yields its offset and length.

    A record passes through in pieces, so its size does not matter.
    """
    offset = 0
    while (found := read_head(source)) is not None:
        head, fields = found
        member, length = zlib.compressobj(level, wbits=31), 0
        length += out.write(member.compress(head))
        left = int(fields["content-length"])
        while left:
            piece = source.read(min(CHUNK, left))
            if not piece:
                raise EOFError("the archive ends within a record")
            left -= len(piece)
            length += out.write(member.compress(piece))
        length += out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield offset, length
        offset += length


def normalise(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each gzip archive of ``archives`` (column archive) under ``folder`` with one member per record.

    Each file is inflated once, from front to back. Returns the index of all members: archive, position,
    offset, length. The same entries lie beside each archive as a text file with the ending .idx.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                path = attempt_file(f"{folder}/members", ".warc.gz")
                with open_old(archive) as raw, gzip.GzipFile(fileobj=raw) as source, open_new(path) as out:
                    members = list(copy_members(io.BufferedReader(source, CHUNK), out, level))
                with open_new(f"{path}.idx") as index:
                    index.write("".join(f"{offset} {length}\n" for offset, length in members).encode())
                found = pd.DataFrame(members, columns=["offset", "length"])
                yield found.assign(archive=path, position=range(len(found)))[["archive", "position", "offset", "length"]]

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    spread.mapInPandas(rewrite, INDEX).write.parquet(f"{folder}/index")
    return archives.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def parse_member(data: bytes) -> tuple[int, int, str, str, int | None, str, bytes | None]:
    """The page of one member. A stored payload is checked against its digest."""
    source = io.BytesIO(gzip.decompress(data))
    _, fields = read_head(source)
    http, _, payload = source.read(int(fields["content-length"])).partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    size = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
    refers_to = fields.get("warc-refers-to")
    if refers_to is None and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return (
        page_of(fields["warc-record-id"]), size, digest, fields["warc-type"], None if refers_to is None else page_of(refers_to),
        fields["warc-target-uri"], payload if refers_to is None else None,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Page, payload and references of every record listed in ``index`` (archive, offset, length), read by offset."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, members in batch.groupby("archive"):
                with open_old(archive) as file:
                    for at in range(0, len(members), 500):
                        part = members.iloc[at : at + 500]
                        rows = [parse_member(file.read_at(int(n), int(start))) for start, n in zip(part["offset"], part["length"], strict=True)]
                        yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    return index.select("archive", "offset", "length").mapInPandas(read, RECORDS)
