"""Write web pages to WARC archives and read archives back as a table of payload chunks.

A payload travels as rows of at most ``CHUNK`` bytes with a record's key and chunk number.
Writing and reading handle one chunk at a time and carry the digest along, so a record of
any size takes the memory of a chunk. Archives lie in the cluster's shared folder, which
tasks reach through Arrow's file systems.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.stage import stage
from listenlake.session import fresh_dir
from listenlake.sources.tables import table_path

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
_RECORD = "urn:page:"
_CHUNKS = ("page_id long, chunk_no long, last boolean, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, data binary")


def with_record_types(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url",
                      least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, digest, record_type, refers_to) of each page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest
    id is a response and the others revisit it. Null pages have an empty payload. Rows
    without an id are responses of their own.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = stage(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first")),
                  "responses")
    again = (F.octet_length("payload") >= least_bytes) & (F.col("page_id") > F.col("first"))
    # Merged at every size, so that a small crawl shows what a large one costs.
    return rows.join(first.hint("merge"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first")).alias("refers_to"))


def to_chunks(records: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row for each chunk of a payload, in order; revisits have one empty chunk."""
    size = F.octet_length("payload").cast("long")
    sent = F.when(F.col("record_type") == "revisit", F.lit(0)).otherwise(size)
    last = F.greatest(F.ceil(sent / chunk) - 1, F.lit(0)).cast("int")
    numbered = records.select("*", size.alias("payload_bytes"), last.alias("__last"),
                              F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
    data = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(
        F.substring("payload", F.col("chunk_no") * chunk + 1, F.lit(chunk)))
    return numbered.select("page_id", F.col("chunk_no").cast("long"), (F.col("chunk_no") == F.col("__last")).alias("last"),
                           "url", "record_type", "refers_to", "payload_bytes", F.col("digest").alias("payload_digest"),
                           data.alias("data"))


def _header(row: dict) -> bytes:
    """The header of a record; fields without a value are left out."""
    revisit = row["record_type"] == "revisit"
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{_RECORD}{row['page_id']}>",
              "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time; archives stay the same on a rerun
              "WARC-Target-URI": "".join((row["url"] or "").split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Refers-To": f"<{_RECORD}{row['refers_to']}>" if revisit else "",
              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else "",
              "Content-Type": "text/html; charset=utf-8", "Payload-Length": str(row["payload_bytes"]),
              "Content-Length": "0" if revisit else str(row["payload_bytes"])}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n").encode()


def write_archives(chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write chunk rows to gzipped archives below ``folder``; returns (path, records), stored.

    Every record is a gzip member of its own. A task starts a new archive when the last one
    is full. Names are unique to an attempt, and only archives in the result count, so a
    task that is run again leaves a stray file but no double record.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root)
        out, path, records, pack, digest, done = None, "", 0, None, None, []
        for batch in batches:
            for row in (r for part in range(0, batch.num_rows, 64) for r in batch.slice(part, 64).to_pylist()):
                if row["chunk_no"] == 0:
                    if out is not None and out.tell() >= archive_bytes:
                        out.close()
                        done.append((path, records))
                        out, records = None, 0
                    if out is None:
                        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(path, compression=None)
                    pack, digest = zlib.compressobj(3, zlib.DEFLATED, 31), hashlib.sha1()
                    out.write(pack.compress(_header(row)))
                digest.update(row["data"])
                out.write(pack.compress(row["data"]))
                if row["last"]:
                    if row["record_type"] == "response" and digest.hexdigest() != row["payload_digest"]:
                        raise ValueError(f"the chunks of record {row['page_id']} do not make up its payload")
                    out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                    records += 1
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_pydict({"path": [p for p, _ in done], "records": [n for _, n in done]},
                                         pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return stage(chunks.mapInArrow(write, "path string, records long"), "archives")


def _records(file: io.BufferedIOBase, chunk: int) -> Iterator[dict]:
    """Chunk rows of one archive; the last of a record has its full size and digest."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        left, digest, number = int(fields["content-length"]), hashlib.sha1(), 0
        size = int(fields.get("payload-length", left))
        key = lambda name: None if (k := fields.get(name, "").strip("<>").removeprefix(_RECORD)) in ("", "None") else int(k)
        revisit = fields["warc-type"] == "revisit"
        while True:
            data = file.read(min(chunk, left))
            if len(data) < min(chunk, left):
                raise ValueError("the archive ends within a record")
            left -= len(data)
            digest.update(data)
            found = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else \
                base64.b32encode(digest.digest()).decode()
            yield {"page_id": key("warc-record-id"), "chunk_no": number, "last": not left,
                   "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": key("warc-refers-to"),
                   "payload_bytes": size, "payload_digest": found if not left else None, "data": data}
            number += 1
            if not left:
                break


def read_archives(archives: DataFrame, folder: str, chunk: int = CHUNK) -> DataFrame:
    """The chunk rows of all ``archives`` (path), one task for each archive.

    ``payload_digest`` is computed from the chunks and stands in a record's last row; that
    of a revisit is the one it names.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("chunk_no", pa.int64()), ("last", pa.bool_()), ("url", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("data", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for row in _records(io.BufferedReader(file), chunk):
                        rows.append(row)
                        size += len(row["data"]) + 500
                        if size >= 4 * chunk:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, _CHUNKS)


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and list what each record holds."""
    folder = fresh_dir(spark, "warc")
    pages = with_record_types(spark.read.parquet(table_path(tables_dir, "pages")))
    archives = write_archives(to_chunks(pages), folder)
    return read_archives(archives, folder).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
