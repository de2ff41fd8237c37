"""WARC archives with an index: write once, then read back only the byte ranges asked for.

Every reader starts from the index, which has the archive, offset, length, URL
and payload digest of every record.  Each record is a gzip member of its own, so
a byte range is enough to read it.  A task writes its records to archives with
names of their own and returns their index rows: the index names only archives of
tasks that finished, so a task that ran twice does no harm.  Readers sort the
selected ranges by place and fetch neighbours in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.session import cut_lineage

END = "\r\n\r\n"
ARCHIVE_BYTES = 64 << 20
GAP = 64 << 10  # bytes between two records that are read along rather than skipped
READ = 4 << 20  # bytes fetched at once
TASK = 32 << 20  # bytes of archives that a task reads, about
INDEX = "path string, offset long, length long, page_id long, url string, payload_digest string"
RECORD = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32: every 20 bits of the hex digest are four base32 digits."""
    digest = F.sha1(payload)
    fours = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*fours)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def records(pages: DataFrame, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """One WARC record per page: page_id, url, payload_digest and the bytes of the `record`.

    Of pages with equal payloads the one with the largest page_id is a response
    and the others are revisits of it; payloads under `min_revisit_bytes` are
    always responses.  A revisit keeps its HTTP head, which tells the payload's size.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("payload_digest"),
                         F.octet_length(html).cast("long").alias("payload_bytes"))
    # Only payloads that occur twice need the join; stored first, so that it can split one that a third of the pages share.
    newest = cut_lineage(known.groupBy("payload_digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
                         .where("n > 1 and response_id is not null").drop("n"))
    known = known.join(newest.hint("shuffle_hash"), "payload_digest", "left")
    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("html")))
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", ""), F.lit("about:blank"))
    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: <"), _name(F.col("page_id")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), _name(F.col("response_id")), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END), F.col("block"), F.lit(END)))
    return known.withColumn("block", block).select(F.col("page_id").cast("long").alias("page_id"), "url", "payload_digest", record.cast("binary").alias("record"))


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path or URI, and the path within it."""
    return fs.FileSystem.from_uri("file:///" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write `pages` (page_id, url, html) as WARC archives below the new folder `folder`, and return the index.

    A null html is an empty payload.  Repeated pages are records of their own.
    An archive is closed once it has `archive_bytes` or more.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = _store(f"{folder}/archives")
        store.create_dir(inner, recursive=True)
        file = None
        try:
            for batch in batches:
                paths, offsets, lengths = [], [], []
                for record in batch["record"]:
                    if file is None:
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        file = store.open_output_stream(f"{inner}/{name}", compression=None)
                    member = gzip.compress(record.as_buffer(), mtime=0)
                    file.write(member)
                    paths.append(f"{folder}/archives/{name}")
                    offsets.append(offset)
                    lengths.append(len(member))
                    offset += len(member)
                    if offset >= archive_bytes:
                        file.close()
                        file = None
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array(paths, pa.string()), "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64()),
                    "page_id": batch["page_id"], "url": batch["url"], "payload_digest": batch["payload_digest"]})
        finally:
            if file is not None:
                file.close()

    records(pages, date).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _parse(raw: bytes, with_payload: bool) -> tuple:
    """The fields of RECORD from the gzip member of one record."""
    head, _, block = gzip.decompress(raw)[:-len(END)].partition(END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(END.encode())
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers = fields.get("WARC-Refers-To")
    return fields["WARC-Record-ID"][1:-1], kind, refers and refers[1:-1], size, digest, payload if with_payload and kind == "response" else None


def _ranges(places: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows sorted by place, cut where the file changes, a gap is too wide or a read grows too long."""
    first, end, file = 0, 0, None
    begin = 0
    for i, (path, offset, length) in enumerate(zip(places["path"], places["offset"], places["length"], strict=True)):
        if i and (path != file or offset - end > GAP or offset + length - begin > READ):
            yield places.iloc[first:i]
            first = i
        if first == i:
            begin = offset
        file, end = path, offset + length
    if len(places):
        yield places.iloc[first:]


def read_records(selected: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that `selected`, rows of an index, points to; a response is checked against its digest."""
    # A task reads stretches of archives in order.  Their number follows the bytes to read: index rows say little about them.
    tasks = (selected.agg(F.sum("length")).first()[0] or 0) // TASK + 1
    places = (selected.select("path", "offset", "length").withColumn("stretch", F.floor(F.col("offset") / READ))
              .repartition(tasks, "path", "stretch").sortWithinPartitions("path", "offset").select("path", "offset", "length"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for near in _ranges(batch):
                store, inner = _store(near["path"].iloc[0])
                begin = int(near["offset"].iloc[0])
                with store.open_input_file(inner) as file:
                    file.seek(begin)
                    data = file.read(int(near["offset"].iloc[-1] + near["length"].iloc[-1]) - begin)
                rows = [_parse(data[at - begin:at - begin + n], with_payload) for at, n in zip(near["offset"], near["length"], strict=True)]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    return places.mapInPandas(run, RECORD)


def page_id(name: Column) -> Column:
    """The page_id in a record's name; null if the page had none."""
    return F.nullif(F.regexp_extract(name, r"^urn:page:(-?\d*)$", 1), F.lit("")).cast("long")
