"""Web archives (WARC) compressed with Zstandard: one frame per record, a shared dictionary in front.

The dictionary lies in a skippable frame at the start of each archive, so any archive can
be read alone. Records are written and read one at a time; an archive never has to fit in
memory. Pages with equal payloads are stored once: the page with the least id is a
`response`, the others are `revisit` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import sys
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that archives keep their dictionary in
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, payload_col: str, size: int = 64 << 10, samples: int = 500) -> bytes:
    """A dictionary from at most `samples` pages' first 16 KB; empty if there is too little to learn from."""
    text = F.col(payload_col)
    some = pages.where(F.length(text) > 0).select(F.substring(text, 1, 16 << 10).alias("t"))
    texts = [r["t"].encode() for r in some.orderBy(F.xxhash64("t")).limit(samples).collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_bytes(page, date: str) -> bytes:
    """One WARC record. `page` has id, url, payload (bytes) and first, the id it repeats or None."""
    payload, digest = page.payload, sha1_base32(page.payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = page.first is not None
    block = http if again else http + payload
    fields = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<urn:page:{page.id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if page.url is None else quote(page.url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{page.first}>" if again else None,
        "WARC-Profile": REVISIT_PROFILE if again else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", *,
    least_revisit_bytes: int = 0, archive_bytes: int = 256 << 20, level: int = 3, date: str | None = None,
) -> DataFrame:
    """Write every page into archives under `folder`; returns (path, records), one row per archive.

    `folder` is a URI that all executors can write to. The payload is the page's text in
    UTF-8; null is empty. Payloads of at least `least_revisit_bytes` bytes that are equal
    are stored once. Only archives in the returned table count: a task that is run again
    writes new files, and those of the lost attempt are listed nowhere. Repeated ids are
    separate records; a null id is written as `None`. Other columns are ignored.
    """
    text = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), text.cast("binary").alias("payload"),
        F.sha2(text, 256).alias("digest"),
    )
    repeated = stored(
        rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "archive-repeats",
    )
    roles = rows.join(repeated, "digest", "left").select(
        "id", "url", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).cast("string").alias("first")
    )
    dictionary = train_dictionary(pages, payload_col)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        fs, base = FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer, out, name, written, records = zstandard.ZstdCompressor(level=level, dict_data=shared), None, "", 0, 0
        try:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    if out is None:
                        name, written, records = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                        out = fs.open_output_stream(f"{base}/{name}")
                        if dictionary:
                            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    frame = packer.compress(record_bytes(page, date))
                    out.write(frame)
                    written, records = written + len(frame), records + 1
                    if written >= archive_bytes:
                        out.close()
                        out = None
                        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})
            if out is not None:
                out.close()
                out = None
                yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})
        finally:
            if out is not None:
                out.close()

    return stored(roles.mapInPandas(write, "path string, records long"), "archive-list")


def frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive, with the dictionary of its leading skippable frame if it has one."""
    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        content = stream.read(struct.unpack("<II", head)[1])
        if not content.startswith(DICTIONARY_MAGIC):  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, head = zstandard.ZstdCompressionDict(content), b""
    unpacker, data = zstandard.ZstdDecompressor(dict_data=dictionary), head
    while data := data or stream.read(1 << 20):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise ValueError("archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """A record's fields after its version, header, lengths and payload digest have been validated."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/1.") or len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"not a valid record: {version[:20]!r}, {len(rest)} bytes for a block of {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its header")
    name = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") if key in fields else None
    return {
        "id": name("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": name("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """(id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of every record.

    `archives` has a column `path`. Lengths and digests of a revisit are those of the full
    payload it refers to; its own payload is null, as are all if `payloads` is false. A
    record whose headers, lengths or digest do not agree fails the job.
    """
    columns = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        for path in (p for batch in batches for p in batch["path"]):
            fs, name = FileSystem.from_uri(path)
            with fs.open_input_stream(name) as stream:
                held, size = [], 0
                for data in frames(stream):
                    record = parse_record(data)
                    held.append(record if payloads else record | {"payload": None})
                    size += len(data)
                    if size > 16 << 20:
                        yield pd.DataFrame(held, columns=columns)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=columns)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count()), F.col("path")).mapInPandas(
        read,
        "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, "
        "payload binary",
    )
