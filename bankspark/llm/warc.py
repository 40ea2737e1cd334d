"""Web archives in Zstandard-compressed WARC files.

An archive starts with a skippable frame that holds its compression dictionary;
after it, each record is a frame of its own. Archives are written by Spark's
text writer, with an empty skippable frame as the separator, so that a lost
task leaves no half-written archive behind and any store that Spark can write
to will do.
"""

from __future__ import annotations

import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankspark.llm.frames import broadcast_if_small, materialise

FRAME = 0xFD2FB528
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY = 0x184D2A5D
SEPARATOR = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD_SCHEMA = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary, error string")


def payload_digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1."""
    return b32encode(sha1(payload).digest()).decode()


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url is not None else None
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
        *([f"WARC-Target-URI: {uri}"] if uri is not None else []), f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pack_archive(records: list[bytes], dictionary_bytes: int = 16_384, level: int = 3) -> bytes:
    """One archive. The dictionary is trained on up to 256 records spread over it; too few records have none."""
    samples = [r[:16_384] for r in records[::len(records) // 256 + 1]]
    out, trained = [], None
    if len(samples) >= 16 and sum(map(len, samples)) >= 4 * dictionary_bytes:
        try:
            trained = zstandard.train_dictionary(dictionary_bytes, samples, k=256, d=8)
            data = trained.as_bytes()
            out.append(struct.pack("<II", DICTIONARY, len(data)) + data)
        except zstandard.ZstdError:  # samples too alike to learn from
            trained = None
    packer = zstandard.ZstdCompressor(level=level, dict_data=trained, write_checksum=True)
    return b"".join([*out, *map(packer.compress, records)])


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame at ``at`` ends, by its block headers."""
    end = at + zstandard.frame_header_size(data[at:at + 18])
    last = False
    while not last:
        head = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        end += 3 + (1 if kind == 1 else size)
        if end > len(data) or kind == 3:
            raise ValueError("the frame is cut off or damaged")
    return end + 4 * zstandard.get_frame_parameters(data[at:at + 18]).has_checksum


def unpack_archive(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if magic == DICTIONARY and at == 0:
                stored = bytes(view[8:8 + size])
                if stored[:4] == struct.pack("<I", FRAME):
                    stored = zstandard.ZstdDecompressor().decompressobj().decompress(stored)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored))
            at += 8 + size
        elif magic == FRAME:
            end = _frame_end(view, at)
            yield reader.decompressobj().decompress(view[at:end])
            at = end
        else:
            raise ValueError(f"no frame starts at byte {at}")


def parse_record(record: bytes) -> dict:
    """The fields of a record, or what is wrong with it in ``error``."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        return out | {"error": "not a WARC record"}
    if missing := [k for k in REQUIRED if not fields.get(k)]:
        return out | {"error": f"missing header {missing[0]}"}
    length = fields["content-length"]
    if not length.isascii() or not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": f"content length {length} does not match the record"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
    out["payload_bytes"] = int(stated[1]) if stated else len(payload)
    if out["record_type"] == "revisit":
        return out
    out["payload"] = payload
    if len(payload) != out["payload_bytes"]:
        return out | {"error": "payload length does not match its header"}
    if out["payload_digest"] and out["payload_digest"] != payload_digest(payload):
        return out | {"error": "payload digest does not match"}
    return out


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_from_bytes: int = 0, archive_bytes: int = 32 << 20,
                   id_prefix: str = "urn:page:", date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row into archives of about ``archive_bytes`` before compression.

    Of rows with equal payloads of at least ``revisit_from_bytes`` bytes, the one
    with the largest id holds the payload; the others are revisit records that
    refer to it. A null payload is empty, a null url is left out, and a row
    without an id always holds its own payload. An empty table gives no archive.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    digests = materialise(rows.where(F.octet_length("payload") >= revisit_from_bytes)
                          .select("id", F.unhex(F.sha1("payload")).alias("digest")), "warc-digests")
    shared = digests.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = materialise(digests.join(shared, "digest").where("id <> first").select("id", "digest", "first")
                           .distinct(), "warc-revisits")
    sources = rows.withColumn("digest", F.unhex(F.sha1("payload"))).join(
        broadcast_if_small(revisits), ["id", "digest"], "left").select("id", "url", "payload", "first")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, held = [], 0
        for batch in batches:
            for i, url, payload, first in zip(*(batch.column(k) for k in range(4))):
                first = first.as_py()
                records.append(_record(f"{id_prefix}{i.as_py()}", url.as_py(), payload.as_py(),
                                       None if first is None else f"{id_prefix}{first}", date))
                held += len(records[-1])
                if held >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([pack_archive(records)], pa.binary())], ["archive"])
                    records, held = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([pack_archive(records)], pa.binary())], ["archive"])

    (sources.mapInArrow(archive, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives in a folder.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of
    revisit records. A record that breaks the format has the reason in ``error``;
    an archive that cannot be read on gives one row with it. ``payloads=False``
    leaves the payloads out after checking them.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def records(path: str, data: bytes) -> Iterator[dict]:
        try:
            for record in unpack_archive(data):
                yield {"archive": path} | parse_record(record)
        except (ValueError, zstandard.ZstdError) as e:
            yield {"archive": path, "error": str(e)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in names])
        for batch in batches:
            for path, data in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for row in records(path.as_py(), data.as_py()):
                    held += len(row.get("payload") or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
            .mapInArrow(read, RECORD_SCHEMA))
