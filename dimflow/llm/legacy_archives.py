"""Converter from legacy ARC archives to WARC, and a reader for the result.

An ARC file begins with a description that names its version; the version
fixes the fields of every record's header line, whose last field declares the
record's length. Each record becomes a WARC record with an identifier, time
stamp and payload digest made from what the old record states, so converting
twice gives the same archive. Of records with equal payloads of at least
``MIN_SHARED_BYTES``, one keeps the payload and the others refer to it.

Records are written by Spark's text writer with the WARC record end as line
end, as gzip files of a limited number of records.

Defined cases: an unreadable date becomes the year 1970; a record without the
key header has a null key and keeps its payload; a file that ends within a
record yields the part that is there; an empty table gives an empty archive.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.graph import splittable_key

MIN_SHARED_BYTES = 1000
RECORDS_PER_FILE = 5_000
KEY_HEADER = "X-Record-Key"

# Fields of a record's header line in each version of the format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORDS = ("record_id string, url string, ip string, date string, key long, head binary, payload binary, "
           "payload_bytes long, payload_digest string")
WARC_ROWS = ("record_id string, record_type string, url string, date string, key long, payload_bytes long, "
             "payload_digest string, refers_to string")


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record after the file's description."""
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(content):
        line_end = content.find(b"\n", at)
        line = content[at:line_end if line_end >= 0 else len(content)]
        if not line.strip():  # the line end after a record
            at += len(line) + 1
            continue
        if line.startswith(b"filedesc://"):
            length = int(line.rsplit(b" ", 1)[1])
            fields = ARC_FIELDS.get(content[line_end + 1:line_end + 2], fields)
        else:
            values = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
            header = dict(zip(fields, values))
            length = int(header["length"])
            yield header, content[line_end + 1:line_end + 1 + length]
        at = line_end + 1 + length


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP head, with its closing blank line, and the payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, blank, payload = content.partition(b"\r\n\r\n")
    return head + blank, payload


def header_key(head: bytes, name: str = KEY_HEADER) -> int | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":\s*(-?\d+)\s*$", head)
    return int(found[1]) if found else None


def warc_date(date: str) -> str:
    digits = date if re.fullmatch(r"\d{14}", date) else "19700101000000"
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def _batches(rows: Iterator[tuple], schema: str, sizes: int) -> Iterator[pa.RecordBatch]:
    """Record batches of a few megabytes; column ``sizes`` holds the long values."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + (len(row[sizes] or b"") if sizes >= 0 else 0)
        if size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*held), fields)], [n for n, _ in fields])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*held), fields)], [n for n, _ in fields])


def read_arc(files: DataFrame, contents: bool = True) -> DataFrame:
    """Records of ARC files given as ``content``, as Spark's ``binaryFile`` source reads them.

    Without ``contents``, ``head`` and ``payload`` stay null and never leave the Python worker.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for value in batch.column(0):
                for fields, content in arc_records(value.as_py() or b""):
                    head, payload = split_http(content)
                    digest, key = hashlib.sha1(payload).hexdigest(), header_key(head)
                    name = f"{fields['url']} {fields['date']} {digest} {key}"
                    yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", fields["url"], fields["ip"], warc_date(fields["date"]),
                           key, head if contents else None, payload if contents else None, len(payload), digest)

    return files.select("content").mapInArrow(lambda batches: _batches(rows(batches), RECORDS, 6), RECORDS)


def convert_to_warc(files: DataFrame, folder: str) -> None:
    """Write the records of ARC ``files`` as a WARC archive into ``folder``, which must not exist yet."""
    records = read_arc(files)
    shared = (read_arc(files, contents=False).where((F.col("payload_bytes") >= MIN_SHARED_BYTES) & F.col("key").isNotNull())
              .groupBy("payload_digest").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("key", "record_id")).alias("kept"))
              .where("n > 1").select(splittable_key("payload_digest").alias("k"), "kept"))
    # Short payloads have keys of their own, so that they spread and match nothing.
    own = F.when(F.col("payload_bytes") >= MIN_SHARED_BYTES, splittable_key("payload_digest")).otherwise(F.concat(F.lit("-"), "record_id"))
    placed = records.withColumn("k", own).join(shared, "k", "left")
    revisit = F.coalesce(F.col("kept.record_id") != F.col("record_id"), F.lit(False))
    body = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")), F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: <"),
                                 F.col("kept.record_id"), F.lit(">\r\nX-Payload-Length: "), F.col("payload_bytes").cast("string"))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit("\r\n"))
    (placed.select(F.concat(lines.cast("binary"), body).cast("string").alias("value"))
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip", lineSep="\r\n\r\n"))


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and content of every record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


class _Unzipped(io.RawIOBase):
    """The bytes of a gzip file, unpacked as they are read."""

    def __init__(self, packed: bytes):
        self.rest, self.unpack = packed, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self.rest or not self.unpack.eof:
            out = self.unpack.decompress(self.rest, len(buffer))
            self.rest = self.unpack.unconsumed_tail
            if self.unpack.eof and self.unpack.unused_data:  # the next member
                self.rest, self.unpack = self.unpack.unused_data, zlib.decompressobj(31)
            if out:
                buffer[:len(out)] = out
                return len(out)
            if not self.rest:
                break
        return 0


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the gzip WARC files in ``folder``; columns as in ``WARC_ROWS``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of
    records that refer to another one's; for the others they are measured.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for value in batch.column(0):
                for fields, content in warc_records(io.BufferedReader(_Unzipped(value.as_py()), 1 << 18)):
                    head, payload = split_http(content)
                    refers_to = fields.get("warc-refers-to", "").strip("<>") or None
                    yield (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"], header_key(head),
                           int(fields["x-payload-length"]) if refers_to else len(payload),
                           fields["warc-payload-digest"].removeprefix("sha1:") if refers_to else hashlib.sha1(payload).hexdigest(), refers_to)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(lambda batches: _batches(rows(batches), WARC_ROWS, -1), WARC_ROWS)


def referred_keys(records: DataFrame) -> DataFrame:
    """``records`` of :func:`read_warc` with ``refers_to`` as the key of the record referred to."""
    kept = records.where("refers_to is null").select(F.col("record_id").alias("_kept"), F.col("key").alias("_key"))
    plain = records.where("refers_to is null").withColumn("refers_to", F.lit(None).cast("long"))
    others = records.where("refers_to is not null").join(kept, F.col("refers_to") == F.col("_kept"), "left")
    return plain.unionByName(others.withColumn("refers_to", F.col("_key")).drop("_kept", "_key"))
