"""WARC archives compressed record by record with a shared Zstandard dictionary.

Web pages are short and alike, so single records compress badly on their own.
A dictionary built from a sample of the records makes up for it: it stands in
a skippable frame at the head of every file, and each record is a frame of its
own, so that one record can be read without the others.

Spark's text writer and reader move the frames.  They need a separator between
rows; an empty skippable frame, eight ASCII characters, is one that any
Zstandard reader passes over.  Files thus go through Spark's commit protocol
to any store, and are read back in parallel.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

SEPARATOR = "P*M\x18\0\0\0\0"  # magic number 0x184D2A50, length 0
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def name_of(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the HTTP header but no payload."""
    header = HTTP.format(len(payload)).encode()
    block = header if refers_to is not None else header + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", name_of(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join((url or "about:blank").split())),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", name_of(refers_to)), ("WARC-Profile", REVISIT)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of a record, with its HTTP header's length field and its payload."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return fields | {"size": int(size.split(": ")[1]), "payload": payload}


def number_of(name: str | None) -> int | None:
    return int(name[len("<urn:x-page:"):-1]) if name else None


def with_originals(pages: DataFrame, least: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: the page that keeps an equal payload.

    Of equal payloads of at least ``least`` bytes the one with the largest
    ``page_id`` is kept; rows that repeat this id are all kept.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    kept = (rows.where(F.octet_length("payload") >= least).groupBy("sha")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("sha", "kept"))
    return rows.join(kept, "sha", "left").select(
        "page_id", "url", "payload", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, least: int = 0, sample: int = 500, dictionary_bytes: int = 1 << 16,
                   level: int = 3, date: datetime.datetime | None = None) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files in ``path``.

    The dictionary is built from ``sample`` records, chosen by the hash of
    their id.  A null ``html`` is an empty payload; rows without ``page_id``
    cannot be named and are left out.
    """
    stamp = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    some = pages.where("page_id is not null").select("page_id", "url", "html").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    examples = [record(r.page_id, r.url, (r.html or "").encode(), None, stamp) for r in some.toLocalIterator()]
    shared = trained(examples, dictionary_bytes)

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(shared) if shared else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=True)
        first = DICTIONARY_MAGIC + len(shared).to_bytes(4, "little") + shared
        for batch in batches:
            refers = [None if pd.isna(r) else int(r) for r in batch["refers_to"]]
            found = [packer.compress(record(*row, stamp)) for row in zip(batch["page_id"], batch["url"], batch["payload"], refers)]
            yield pd.DataFrame({"frame": [first, *found] if first else found})
            first = b""

    (with_originals(pages, least).withColumn("refers_to", F.col("refers_to").cast("string"))
     .mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).text(path))


def trained(examples: list[bytes], size: int) -> bytes:
    """A dictionary built from records, or none where they are too few to build one from."""
    try:
        return zstandard.train_dictionary(size, examples, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``payload``, which is null for revisits.  A payload that doesn't match its
    digest is an error.
    """
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    head = frames.where(is_dictionary).first()
    shared = bytes(head["frame"][8:]) if head else b""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        for batch in batches:
            rows = []
            for fields in (parsed(reader.decompress(frame)) for frame in batch["frame"]):
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                kept = fields["WARC-Type"] == "response"
                if kept and payload_digest(fields["payload"]) != digest:
                    raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                rows.append((str(number_of(fields["WARC-Record-ID"])), fields["WARC-Target-URI"], fields["WARC-Type"],
                             fields.get("WARC-Refers-To", "")[len("<urn:x-page:"):-1] or None, fields["size"], digest,
                             fields["payload"] if kept else None))
            yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return (frames.where(~is_dictionary)
            .mapInPandas(records, "page_id string, url string, record_type string, refers_to string, "
                                  "payload_bytes bigint, payload_digest string, payload binary")
            .withColumn("page_id", F.col("page_id").cast("bigint")).withColumn("refers_to", F.col("refers_to").cast("bigint")))
