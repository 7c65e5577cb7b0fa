"""WARC archives: written as one gzip stream, normalised to one member per record.

Spark's text writer makes the archives: a record is a line whose separator is
the record end of the format, and its gzip codec wraps each whole file in a
single stream. Such a monolithic archive can only be read from its start. The
normaliser inflates it once, in pieces of bounded size, writes every record as
a gzip member of its own and, beside the archive, a sidecar index of offsets,
through which any record is read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.llm.files import open_store, replaced
from pagewatch.session import job_folder

MIN_REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 1 << 20
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """`pages` (id, url, payload) with payload_bytes, payload_digest and refers_to.

    Of equal payloads of at least `min_bytes` bytes the smallest id stands for
    all; the others refer to it. Only digests are grouped, never payloads.
    """
    marked = pages.withColumns({
        "payload": F.coalesce("payload", F.lit("")),
        "payload_bytes": F.octet_length(F.coalesce("payload", F.lit(""))).cast("long"),
        "payload_digest": F.sha2(F.coalesce("payload", F.lit("")).cast("binary"), 256),
    })
    large = marked.filter(F.col("payload_bytes") >= min_bytes)
    firsts = large.groupBy("payload_digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeats = (
        large.select("id", "payload_digest").join(firsts, "payload_digest").filter("id > first")
        .groupBy("id", "payload_digest").agg(F.min("first").alias("refers_to"))
    )
    return marked.join(repeats, ["id", "payload_digest"], "left")


def _record(date: str) -> Column:
    """The text of one record, without the record end."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), body)
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = [
        F.when(revisit, "WARC/1.1\r\nWARC-Type: revisit").otherwise("WARC/1.1\r\nWARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("id"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("payload_bytes")),
        F.when(revisit, F.concat(
            F.lit(f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">")
        )),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http)),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), http)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write records (id, url, payload, payload_bytes, payload_digest, refers_to) as `*.gz` archives."""
    pages.select(_record(date).alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "zlib.compress.level", "BEST_SPEED"
    ).text(folder)


def _inflated(uri: str) -> Iterator[bytes]:
    store, path = open_store(uri)
    with store.open_input_stream(path, compression=None) as source:
        stream = zlib.decompressobj(31)
        while piece := source.read(_PIECE):
            while piece:
                yield stream.decompress(piece, _PIECE)
                piece = stream.unconsumed_tail
                if stream.eof:
                    piece, stream = stream.unused_data, zlib.decompressobj(31)
        yield stream.flush()


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, each with its record end, cut from a stream of pieces."""
    held = bytearray()
    for piece in pieces:
        held += piece
        at = 0
        while (head := held.find(b"\r\n\r\n", at)) >= 0:
            end = head + 8 + int(_LENGTH.search(held, at, head + 2)[1])
            if len(held) < end:
                break
            yield bytes(held[at:end])
            at = end
        del held[:at]
    if held:
        raise ValueError(f"the archive ends within a record ({len(held)} bytes left)")


def normalise(uri: str, target: str) -> None:
    """Rewrite one archive with a gzip member per record, and its sidecar index.

    The index `<target>.idx` has a line with offset and length per record.
    """
    at, lines = 0, []
    with replaced(target) as out:
        for record in records(_inflated(uri)):
            member = gzip.compress(record, 1, mtime=0)
            out.write(member)
            lines.append(f"{at}\t{len(member)}\n")
            at += len(member)
    with replaced(f"{target}.idx") as out:
        out.write("".join(lines).encode())


def _listed(spark: SparkSession, folder: str, names: str) -> DataFrame:
    """(path) of the files in a folder, dealt out to tasks by their size."""
    return spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder).select("path")


def normalise_archives(spark: SparkSession, source: str, folder: str) -> None:
    """Normalise every `*.gz` archive of the folder `source` into `folder`."""
    store, path = open_store(folder)
    store.create_dir(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch.path):
            normalise(path, f"{folder}/{path.rpartition('/')[2].removesuffix('.txt.gz')}.warc.gz")
            yield pd.DataFrame({"done": [1]})

    _listed(spark, source, "*.gz").mapInPandas(run, "done int").agg(F.sum("done")).collect()


def _parsed(member: bytes) -> tuple:
    record = gzip.decompress(member)
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block.partition(b"\r\n\r\n")[2]
    page = int(fields["WARC-Record-ID"][10:-1])
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["WARC-Payload-Length"])
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None:
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    return page, fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], refers_to and int(refers_to[10:-1]), payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of normalised archives, read through their sidecar indexes.

    Columns: id, url, payload_bytes, payload_digest, record_type, refers_to and,
    unless `payloads` is false, payload (empty for revisits). Size and digest of
    a response are those of the payload read; a revisit states them.
    """
    columns = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch.path):
            store, own = open_store(path)
            with store.open_input_stream(f"{own}.idx", compression=None) as index:
                lengths = [int(line.split(b"\t")[1]) for line in index.read().splitlines()]
            with store.open_input_stream(own, compression=None, buffer_size=_PIECE) as source:
                rows, held = [], 0
                for length in lengths:
                    rows.append(_parsed(source.read(length)))
                    held += len(rows[-1][-1])
                    if held > 16 * _PIECE or len(rows) >= 5000:
                        yield _frame(rows, columns, payloads)
                        rows, held = [], 0
                yield _frame(rows, columns, payloads)

    schema = "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return _listed(spark, folder, "*.warc.gz").mapInPandas(run, schema + ", payload binary" * payloads)


def _frame(rows: list[tuple], columns: list[str], payloads: bool) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
    return frame if payloads else frame.drop(columns="payload")


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> str:
    """Archive pages and return the folder of the normalised archives.

    Null payloads are empty, a null url leaves out its field, rows without an
    id are left out. Rows that repeat an id each give a record. Other columns
    are ignored. The folder lies in the shared folder.
    """
    spark = pages.sparkSession
    own = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    raw, folder = job_folder(spark, "warc-streams"), job_folder(spark, "warc")
    write_archives(with_revisits(own.filter("id IS NOT NULL")), raw)
    normalise_archives(spark, raw, folder)
    return folder
