"""Web archives (WARC) of Zstandard frames with a shared dictionary: writing, reading and checking.

An archive begins with a skippable frame that holds the dictionary; every
record is a frame of its own. Spark writes the files: a row is a frame, and the
text writer's line separator is an empty skippable frame, which readers pass
over. So archives land through the job's own commit on any file system.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.session import run_folder, ship_package

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DATE = "2000-01-01T00:00:00Z"
RECORD = "page_id string, url string, payload binary, digest string, payload_bytes bigint, record_type string, refers_to string"


def train_dictionary(pages: DataFrame, html_col: str = "html", sample_rows: int = 500, size: int = 65536) -> bytes:
    """A compression dictionary from the first 16 KB of at most ``sample_rows`` pages; it affects size only. Few pages: none."""
    rows = pages.where(F.length(html_col) > 0).select(F.substring(html_col, 1, 16384)).limit(sample_rows).collect()
    samples = [r[0].encode() for r in rows]
    if len(samples) < 50:
        return b""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # pages too alike to learn from
        return b""


def mark_revisits(pages: DataFrame, least_bytes: int = 100, archive_bytes: int = 64 << 20, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Decide each page's record: the smallest id of equal payloads of ``least_bytes`` or more is the response, others revisit it.

    Returns ``page_id, url, payload, digest, payload_bytes, refers_to``, in
    partitions of about ``archive_bytes`` of payload. A null page is an empty
    payload. Pages with a null id, and repeats of the response's own id, are
    responses.
    """
    payload = F.coalesce(html_col, F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")) \
        .withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    # Ids and digests alone find the revisits; payloads move once, spread by page, however many pages are equal.
    ids = rows.where(F.col("payload_bytes") >= least_bytes).select("page_id", "digest")
    first = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = ids.join(first, "digest").where("page_id > refers_to").distinct()
    total = pages.agg(F.sum(F.octet_length(html_col))).first()[0] or 0
    return rows.repartition(max(1, -(-total // archive_bytes)), "page_id", "digest").join(revisits, ["page_id", "digest"], "left") \
        .select("page_id", "url", "payload", "digest", "payload_bytes", "refers_to")


def encode_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header with the payload's length and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Date", DATE)]
    fields += [("WARC-Record-ID", f"<urn:page:{page_id}>")] if page_id is not None else [("WARC-Record-ID", "<urn:page>")]
    fields += [("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url))] if url is not None else []
    fields += [("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple:
    """Read one record back and check its version, headers and lengths; raises ValueError for a damaged one."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version not in ("WARC/1.0", "WARC/1.1") or not gap:
        raise ValueError("not a WARC record")
    missing = {"WARC-Type", "WARC-Date", "WARC-Record-ID", "Content-Length"} - fields.keys()
    if missing:
        raise ValueError(f"WARC header without {sorted(missing)}")
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"block of {len(rest) - 4} bytes where the header states {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    stated = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    kind = fields["WARC-Type"]
    if len(payload) != (stated if kind == "response" else 0):
        raise ValueError(f"payload of {len(payload)} bytes where HTTP states {stated}")
    name = lambda k: m[1] if (m := re.fullmatch(r"(?s)<urn:page:(.*)>", fields.get(k, ""))) else None
    return (name("WARC-Record-ID"), fields.get("WARC-Target-URI"), payload, fields["WARC-Payload-Digest"].removeprefix("sha256:"), stated,
            kind, name("WARC-Refers-To"))


def encode_frames(dictionary: bytes, level: int):
    """Arrow function: pages -> frames; a partition becomes one archive and begins with the dictionary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared, write_content_size=True)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")]
            for k in range(batch.num_rows):
                frames.append(packer.compress(encode_record(*(c[k].as_py() for c in columns))))
                if len(frames) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                    frames = []
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


def write_archives(records: DataFrame, path: str, dictionary: bytes = b"", level: int = 3) -> None:
    """Write each partition of the records of ``mark_revisits`` as one archive into the new folder ``path``."""
    ship_package(records.sparkSession)
    frames = records.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")}).mapInArrow(encode_frames(dictionary, level), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).option("compression", "none").text(path)


def read_frames(data: bytes) -> Iterator[bytes]:
    """Decoded records of one archive; the dictionary is taken from the leading skippable frame."""
    view, at, shared = memoryview(data), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends within a skippable frame")
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                shared = bytes(view[8: 8 + size])
                if shared[:4] == struct.pack("<I", 0xFD2FB528):  # the dictionary may itself be compressed
                    shared = zstandard.ZstdDecompressor().decompress(shared)
                shared = zstandard.ZstdCompressionDict(shared)
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
        parts, end = [], at
        while not reader.eof:
            if end >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(reader.decompress(view[end: end + 65536]))
            end += 65536
        at = min(end, len(view)) - len(reader.unused_data)
        yield b"".join(parts)


def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: (path, content) -> records."""
    kind = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("digest", pa.string()),
                      ("payload_bytes", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.string())])
    for batch in batches:
        for path, data in zip(batch.column(0), batch.column(1)):
            rows, size = [], 0
            try:
                for record in read_frames(data.as_buffer()):
                    rows.append(decode_record(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                        rows, size = [], 0
            except (ValueError, zstandard.ZstdError) as problem:
                raise ValueError(f"{path.as_py()}: {problem}") from problem
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder: ``page_id, url, payload, digest, payload_bytes, record_type, refers_to``.

    A revisit has no payload of its own; ``payload_bytes`` and ``digest`` are
    those of the page it revisits. A damaged archive fails the read and is named.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(decode_archives, RECORD)


def page_archive(spark, data_dir: str) -> DataFrame:
    """Write the crawled pages as archives, read them back, and return one row per page with its record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = run_folder(spark, "web-archive") + "/warc"
    write_archives(mark_revisits(pages), folder, train_dictionary(pages))
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, folder).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
