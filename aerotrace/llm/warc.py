"""Write web pages as WARC archives, and read them back.

Pages are cut into ranges of their id that hold about the same number of bytes,
however the ids are spread.  One task sorts a range and writes it as gzip records
while it reads, starting a new file when the current one reaches its size.  HTTP and WARC headers and digests are made
anew from the payload.  A file is written under a temporary name and renamed
when complete, and only files listed in the manifest count, so a task that runs
again replaces its files with the same bytes.  The same pages always give the
same archives.

Of pages with equal payloads, the one with the largest id is stored in full and
the others are ``revisit`` records that refer to it.

Defined results: a null html is an empty payload; a null url leaves out the
target header.  A page without an id has a record id without a number, is read back
without one, and refers to an equal page that has an id.  Rows that repeat id and
payload each give the same record.  An
empty table gives no archives.  Only the named columns are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.llm.storage import broadcast_if_small, read_table
from aerotrace.llm.words import text_slices
from aerotrace.staging import keep, new_folder

RANGE_BYTES = 64 << 20
FILE_BYTES = 32 << 20
CRAWL_TIME = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"

MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def record(page: dict, crawl_time: str = CRAWL_TIME) -> bytes:
    """One gzip member: a response with its payload, or a revisit without."""
    revisit = page["refers_to"] is not None
    payload = page["html"].encode("utf-8", "replace")
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{ID}{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {crawl_time}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        headers.append(f"WARC-Target-URI: {quote(page['url'], safe=''':/?#[]@!$&'()*+,;=%''')}")
    if revisit:
        headers += [f"WARC-Refers-To: <{ID}{page['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def range_starts(sizes: DataFrame, range_bytes: int) -> list[str]:
    """The first ``place`` of each range of about ``range_bytes`` of ``bytes``."""
    parts = keep(sizes.repartitionByRange("place").withColumn("part", F.spark_partition_id()), "places")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.groupBy("part").agg(F.sum("bytes").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.col("first") + F.coalesce(F.col("passed"), F.lit(0))
    starts = (parts.withColumn("passed", F.sum("bytes").over(within)).join(F.broadcast(firsts), "part")
              .groupBy(F.floor(passed / range_bytes)).agg(F.min("place").alias("place")))
    return sorted({row["place"] for row in starts.collect()}) or [""]


def range_number(place: Column, starts: list[str]) -> Column:
    """Position of the last of ``starts`` that is not above ``place``, by halving."""
    held = F.split(F.lit(",".join(starts)), ",")
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(starts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(held, at + step - 1) <= place, at + step).otherwise(at)) - 1


def write_archives(pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES,
                   crawl_time: str = CRAWL_TIME) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder`` and return the
    manifest, which is stored there too."""
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))

    # Sorts as id and digest do; the flipped sign bit puts negative ids first.
    number = F.lpad(F.hex(F.col("page_id").cast("long").bitwiseXOR(F.lit(-1 << 63))), 16, "0")
    pages = pages.withColumn("place", F.concat(F.coalesce(number, F.lit("-")), "digest"))
    sizes = keep(pages.select("page_id", "digest", "place", (F.octet_length("html") + 1).alias("bytes")), "sizes")

    same = sizes.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("copies"))
    same = broadcast_if_small(keep(same.where("copies > 1").drop("copies"), "copied-payloads"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    linked = pages.join(same, "digest", "left").withColumn("refers_to", refers_to)

    starts = range_starts(sizes.select("place", "bytes"), range_bytes)

    def write(batches):
        store, path = fs.FileSystem.from_uri(folder)
        name, number, data, records = None, 0, io.BytesIO(), 0

        def finish() -> pa.RecordBatch:
            file = f"pages-{name:08d}-{number:05d}.warc.gz"
            temporary = f"{path}/{file}.{uuid.uuid4().hex}.tmp"
            with store.open_output_stream(temporary, compression=None) as out:
                out.write(data.getbuffer())
            store.move(temporary, f"{path}/{file}")
            return pa.RecordBatch.from_pydict({"file": [file], "records": [records], "bytes": [data.tell()],
                                               "sha256": [hashlib.sha256(data.getbuffer()).hexdigest()]})

        for batch in batches:
            for part in text_slices(batch, "html"):
                for page in part.to_pylist():
                    if records and (page["range"] != name or data.tell() >= file_bytes):
                        yield finish()
                        number = number + 1 if page["range"] == name else 0
                        data, records = io.BytesIO(), 0
                    name = page["range"]
                    data.write(record(page, crawl_time))
                    records += 1
        if records:
            yield finish()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    # The payloads move once, to their range.
    ranged = linked.withColumn("range", range_number(F.col("place"), starts)).drop("latest")
    written = (ranged.repartitionById(len(starts), "range").sortWithinPartitions("range", "place").drop("place")
               .mapInArrow(write, MANIFEST))
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_archive(stream) -> list[dict]:
    """The records of one uncompressed archive, with their payload's true length
    and digest.  A revisit has no payload; its headers state both."""
    while line := stream.readline():
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        numbers = {name: headers.get(name, "").strip("<>").removeprefix(ID)
                   for name in ("WARC-Record-ID", "WARC-Refers-To")}
        page_id, refers_to = (int(number) if number else None for number in numbers.values())
        stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = headers["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != stated:
            raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
        length = int(http.lower().partition(b"content-length:")[2].split()[0]) if revisit else len(payload)
        yield {"page_id": page_id, "url": headers.get("WARC-Target-URI"),
               "record_type": headers["WARC-Type"], "refers_to": refers_to,
               "payload_bytes": length, "payload_digest": stated, "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that the manifest in ``folder`` lists."""
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload", pa.binary())])

    def read(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with (store.open_input_stream(f"{path}/{file}", compression=None) as raw,
                      gzip.GzipFile(fileobj=raw) as archive):
                    rows, held = [], 0
                    for row in parse_archive(archive):
                        if not payloads:
                            row["payload"] = None
                        held += len(row["payload"] or b"")
                        rows.append(row)
                        if len(rows) >= 1000 or held > FILE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    # Reading is spread by file, whatever the size of the manifest's own files.
    return files.repartition(max(1, min(files.count(), 10_000))).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back."""
    folder = new_folder(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
