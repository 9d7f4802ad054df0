"""WARC archives compressed with Zstandard: one frame for each record, after a shared dictionary.

An archive begins with a skippable frame that holds the dictionary (itself
compressed or not). Every record then has a frame of its own, so records can
be decoded one at a time.

Archives are written by Spark's text writer, which keeps its commit protocol
and works on any store that Spark can write to. The writer ends each line
with a separator; an empty skippable frame serves as one, which readers of
the format pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import islice, repeat

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.arrow import slices

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_FRAME = 0xFD2FB528
#: An empty skippable frame, all of it ASCII.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
#: Each archive's dictionary is trained on this many bytes of its own first records, at most.
TRAINING_BYTES, DICTIONARY_BYTES = 1 << 20, 1 << 15
#: An archive ends after this many bytes of records, or lines of text, so that readers can hold it.
ARCHIVE_BYTES, ARCHIVE_LINES = 256 << 20, 1 << 17
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:record:"
_CHUNK = 1 << 16
_HEADER = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):[ \t]*(.*?)[ \t]*")

RECORD = ("record_id long, record_type string, uri string, date string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary, error string")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def mark_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Find equal payloads: add refers_to, the id of the record that holds the payload, or null.

    ``records`` has record_id, uri and payload (binary, null counts as empty).
    Of equal payloads of ``min_bytes`` or more, the record with the largest id
    keeps its payload; repeated rows of that id keep it too. Rows without an id
    refer to it like any other, and keep their payload if no equal one has an id.
    """
    keyed = (records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
             .withColumn("digest", F.sha2("payload", 256)))
    holders = (keyed.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
               .agg(F.max("record_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    other = F.when(~F.col("holder").eqNullSafe(F.col("record_id")), F.col("holder"))
    return keyed.join(holders, "digest", "left").withColumn("refers_to", other).drop("digest", "holder")


def record_bytes(record_id: int | None, uri: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that repeats all but the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri or ""),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>", "WARC-Profile": REVISIT}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v != "")
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, then one frame for each record; no dictionary for too few records to train on."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    options = {"level": 3, "write_checksum": True, "write_content_size": True}
    try:
        shared = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), [x[:_CHUNK] for x in first])
        packed = zstandard.ZstdCompressor(level=19).compress(shared.as_bytes())
        yield struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed
        coder = zstandard.ZstdCompressor(dict_data=shared, **options)
    except zstandard.ZstdError:
        coder = zstandard.ZstdCompressor(**options)
    for rest in (first, records):
        for record in rest:
            yield coder.compress(record)


def _lines(records: Iterator[bytes], most_bytes: int) -> Iterator[bytes]:
    """The frames of as many archives as the records need, ARCHIVE_LINES for each but the last.

    The text writer starts a new file after that many lines. An archive that is
    full before ends in empty lines, each an empty skippable frame.
    """
    def part(record: bytes) -> Iterator[bytes]:
        size = len(record)
        yield record
        # One line is the dictionary's.
        for record in islice(records, ARCHIVE_LINES - 2) if size < most_bytes else ():
            size += len(record)
            yield record
            if size >= most_bytes:
                return

    missing = 0
    for record in records:
        yield from repeat(b"", missing)
        missing = ARCHIVE_LINES
        for frame in _frames(part(record)):
            missing -= 1
            yield frame


def write_archives(records: DataFrame, path: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write record_id, uri, payload and refers_to as archives in the new folder ``path``.

    Each task begins a new archive after ``archive_bytes`` of records; only a
    single larger record makes one larger.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record_bytes(i, uri, date, payload, to) for part in slices(batches, "payload")
                for i, uri, payload, to in zip(*(c.to_pylist() for c in part.columns), strict=True))
        for frame in _lines(rows, archive_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    frames = records.select("record_id", "uri", "payload", "refers_to").mapInArrow(run, "frame binary")
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR)
     .option("maxRecordsPerFile", ARCHIVE_LINES).text(path))


def archive_records(archive: bytes) -> Iterator[bytes]:
    """The decoded records of one archive. Raises ValueError where a frame is cut or unknown."""
    decoder, at, view = zstandard.ZstdDecompressor(), 0, memoryview(archive)
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"cut frame at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError(f"cut frame at byte {at}")
            if magic == DICTIONARY_FRAME and at == 0:
                shared = bytes(view[8:8 + size])
                if shared[:4] == struct.pack("<I", ZSTD_FRAME):
                    shared = zstandard.ZstdDecompressor().decompress(shared)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
            at += 8 + size
            continue
        if magic != ZSTD_FRAME:
            raise ValueError(f"no frame at byte {at}")
        frame, out = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("cut frame at the end")
            chunk = view[at:at + _CHUNK]
            try:
                out.append(frame.decompress(chunk))
            except zstandard.ZstdError as error:
                raise ValueError(f"bad frame before byte {at + len(chunk)}: {error}") from error
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(out)


def _fields(lines: str) -> dict[str, str]:
    """Header fields by lower-case name. Raises ValueError for a malformed line."""
    out = {}
    for line in lines.split("\r\n"):
        if not (m := _HEADER.fullmatch(line)):
            raise ValueError(f"malformed header line {line[:80]!r}")
        out[m[1].lower()] = m[2]
    return out


def _id(value: str | None) -> int | None:
    found = re.fullmatch(rf"<{ID_PREFIX}(-?\d+)>", value or "")
    return int(found[1]) if found else None


def parse_record(record: bytes) -> dict:
    """The columns of RECORD for one record; ``error`` says what is wrong with it, else it is null."""
    out = dict.fromkeys(x.split()[0] for x in RECORD.split(", "))
    try:
        head, found, rest = record.partition(b"\r\n\r\n")
        version, _, lines = head.decode().partition("\r\n")
        if not found or not re.fullmatch(r"WARC/1\.[01]", version):
            raise ValueError("no WARC header")
        fields = _fields(lines)
        if missing := [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in fields]:
            raise ValueError(f"header without {', '.join(missing)}")
        out |= {"record_id": _id(fields["warc-record-id"]), "record_type": fields["warc-type"],
                "uri": fields.get("warc-target-uri"), "date": fields["warc-date"],
                "refers_to": _id(fields.get("warc-refers-to")),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
        length = fields["content-length"]
        if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
            raise ValueError(f"Content-Length {length} for {len(rest) - 4} bytes")
        block = rest[:-4]
        if (digest := fields.get("warc-block-digest")) and digest != f"sha1:{sha1_base32(block)}":
            raise ValueError("block differs from its digest")
        if not fields.get("content-type", "").startswith("application/http"):
            return out | {"payload": block, "payload_bytes": len(block)}
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(http.decode("latin-1").partition("\r\n")[2]).get("content-length", len(payload)))
        if out["record_type"] == "revisit":
            return out | {"payload_bytes": size}
        if size != len(payload):
            raise ValueError(f"HTTP Content-Length {size} for {len(payload)} bytes")
        if out["payload_digest"] not in (None, sha1_base32(payload)):
            raise ValueError("payload differs from its digest")
        return out | {"payload": payload, "payload_bytes": size}
    except ValueError as error:
        return out | {"error": str(error)}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, with the columns of RECORD.

    A revisit record has no payload but states the size and digest of the one
    it refers to. A record that fails a check, and the rest of an archive whose
    frames cannot be followed, give a row with ``error``.
    """
    schema = RECORD if payloads else RECORD.replace("payload binary, ", "")
    names = [x.split()[0] for x in schema.split(", ")]
    types = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                       for n, t in (x.split() for x in schema.split(", "))])

    def rows(archive: bytes) -> Iterator[dict]:
        try:
            yield from map(parse_record, archive_records(archive))
        except ValueError as error:
            yield {"error": str(error)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for row in rows(archive.as_py()):
                    held.append({n: row.get(n) for n in names})
                    size += len(row.get("payload") or b"") * payloads + 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, types)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, types)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(run, schema)
