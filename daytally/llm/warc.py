"""Web archives of one zstandard frame per record, with a shared dictionary in front.

``write_archives`` turns pages into WARC 1.1 files: the dictionary lies in a leading
skippable frame, every record is a frame of its own, and repeated payloads become revisit
records.  ``read_archives`` loads the dictionary, decodes frame by frame and validates
headers and lengths.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
#: An empty skippable frame.  It is plain ASCII, so Spark's text writer can set it between
#: records as its line separator, and any zstandard reader passes over it.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads from this size are stored once and revisited.
REVISIT_BYTES = 1000
#: Parts that the pages of one payload are dealt out in, so that a frequent payload doesn't
#: meet in one task.
PARTS = 32
#: Pages sampled for the dictionary, and its size.
SAMPLE_PAGES = 200
DICTIONARY_BYTES = 16_384

SCHEMA = ("path string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary, problem string")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from passages of up to SAMPLE_PAGES pages, or none if they are too few.

    Pages are chosen by id alone, so that only the chosen ones' passages leave their tasks.
    Of rows that share an id, one passage counts."""
    chosen = pages.where("page_id is not null").select("page_id").distinct() \
        .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    passages = pages.join(F.broadcast(chosen), "page_id", "left_semi").where("length(html) > 0") \
        .groupBy("page_id").agg(F.min(F.substr("html", F.lit(1), F.lit(4000))).alias("html")).orderBy("page_id").collect()
    data = "".join(r["html"] for r in passages).encode()
    samples = [data[i:i + 500] for i in range(0, len(data), 500)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 100 else b""
    except zstandard.ZstdError:  # the samples have too little in common
        return b""


def sha1_label(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record.  A revisit holds the HTTP head alone, which still tells the length.
    White space and control characters of a URL are percent-encoded."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": sha1_label(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``page_id, url, html`` (null html: empty) to archive
    files in a new ``folder``.

    Of equal payloads of REVISIT_BYTES or more, those of the largest page id are stored and
    all others refer to it.  Spark's own writer commits the files, so they may lie on any
    storage it knows and a lost task leaves nothing behind."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).cast("int").alias("part"))
    stored = rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest") \
        .agg(F.max("page_id").alias("stored_as"), F.count("*").alias("n")).where("n > 1") \
        .select("digest", "stored_as", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("stored_as")), F.col("stored_as"))
    records = rows.join(stored, ["digest", "part"], "left").select(
        F.col("page_id").cast("string"), "url", "payload", other.cast("string").alias("refers_to"))
    dictionary = train_dictionary(pages)

    def compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer, opened = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True), not dictionary
        for batch in batches:
            frames = [] if opened or batch.empty else [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]
            opened = opened or bool(frames)
            for fields in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                frames.append(packer.compress(record(*fields, date)))
            yield pd.DataFrame({"frame": frames})

    records.mapInPandas(compressed, "frame binary").select(F.col("frame").cast("string")) \
        .write.option("lineSep", SEPARATOR).text(folder)


def frame_end(data: memoryview, start: int) -> int:
    """Where the zstandard frame at ``start`` ends: its header, blocks and checksum."""
    at = start + zstandard.frame_header_size(data[start:start + 18])
    while True:
        head = int.from_bytes(data[at:at + 3], "little")
        at += 3 + (1 if head >> 1 & 3 == 1 else head >> 3)
        if at > len(data):
            raise ValueError("archive ends within a frame")
        if head & 1:
            return at + 4 * (data[start + 4] >> 2 & 1)


def frames(data: bytes) -> Iterator[bytes]:
    """Decoded records of an archive.  A dictionary counts only in the first frame; other
    skippable frames are passed over."""
    view, at, unpacker = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic == FRAME:
            end = frame_end(view, at)
            yield unpacker.decompress(view[at:end])
        elif magic & 0xFFFFFFF0 == 0x184D2A50:
            end = at + 8 + size
            if magic == DICTIONARY_FRAME and at == 0:
                content = bytes(view[8:end])
                if content[:4] == struct.pack("<I", FRAME):
                    content = zstandard.ZstdDecompressor().decompress(content)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        else:
            raise ValueError(f"no frame at byte {at}")
        at = end


def parse_record(data: bytes) -> dict:
    """Fields of one record; ``problem`` says what is wrong with it, if anything is."""
    out = dict.fromkeys(("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"))

    def number(urn: str | None) -> int | None:
        m = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(m[1]) if m else None

    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    out |= {"page_id": number(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
            "refers_to": number(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri")}
    missing = [f for f in ("warc-type", "warc-record-id", "warc-date", "content-length") if f not in fields]
    length = fields.get("content-length", "")
    if not gap or version not in ("WARC/1.0", "WARC/1.1"):
        return out | {"problem": "not a WARC record"}
    if missing or not length.isdecimal():
        return out | {"problem": f"missing or invalid headers: {', '.join(missing) or 'content-length'}"}
    if len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "the block's length isn't as stated"}
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length: *(\d+)\s*$", http)
    if not gap or not stated:
        return out | {"problem": "no HTTP head with a length"}
    digest = fields.get("warc-payload-digest", "")
    if not re.fullmatch("sha1:[A-Z2-7]{32}", digest):
        return out | {"problem": "no SHA-1 payload digest"}
    out |= {"payload_bytes": int(stated[1]), "payload_digest": base64.b32decode(digest[5:]).hex()}
    if out["record_type"] == "revisit":
        return out if not payload else out | {"problem": "a revisit with a payload"}
    out["payload"] = payload
    if len(payload) != out["payload_bytes"] or sha1_label(payload) != digest:
        out["problem"] = "the payload's length or digest isn't as stated"
    return out


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, with ``payload`` if asked for.

    A damaged record keeps its row and says why in ``problem``; where an archive can't be
    followed any further, one row without an id reports that."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(path: str, rows: list[dict]) -> pd.DataFrame:
            frame = pd.DataFrame(rows, dtype=object)
            return frame.assign(path=path, payload=frame["payload"] if payloads else None)

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                try:
                    for data in frames(content):
                        rows.append(parse_record(data))
                        if len(rows) == 500:
                            yield table(path, rows)
                            rows = []
                except (ValueError, zstandard.ZstdError) as error:
                    rows.append(parse_record(b"") | {"problem": f"archive is damaged: {error}"})
                if rows:
                    yield table(path, rows)

    return files.mapInPandas(decoded, SCHEMA)
