"""Writing web pages to WARC archives and reading such archives back.

Each record is a gzip member of its own. The first page with a payload (the
one with the smallest id) becomes a ``response``; later pages with the same
payload become ``revisit`` records that name it and repeat no bytes. The reader
goes through an archive once, whatever its size: it inflates a block at a time,
frames records by their Content-Length and checks their digests on the way.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.llm.files import new_file, open_input, open_output
from jobtrace.session import materialize

BLOCK_BYTES = 1 << 18
#: Size at which a task begins its next archive.
ARCHIVE_BYTES = 1 << 30
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "archive string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, intact boolean, problem string"
)


class DamagedArchive(ValueError):
    """The bytes are not a sequence of gzipped WARC records."""


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, uri: str, payload: bytes, payload_digest: str, refers_to: str | None = None, date: str = "") -> bytes:
    """One gzipped record: a response with ``payload``, or a revisit of the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": uri,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    pack = zlib.compressobj(wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Member:
    """The inflated bytes of one gzip member, a block at a time."""

    def __init__(self, source, waiting: bytes):
        self.source, self.inflate, self.raw, self.held, self.read = source, zlib.decompressobj(31), waiting, b"", 0

    def more(self) -> bool:
        """Inflates another block; False at the member's end."""
        while not self.inflate.eof:
            if not self.raw:
                self.raw = self.source.read(BLOCK_BYTES)
            before = len(self.raw)
            try:
                new = self.inflate.decompress(self.raw, BLOCK_BYTES)
            except zlib.error as error:
                raise DamagedArchive(str(error)) from None
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            self.read += before - len(self.raw)
            if new:
                self.held += new
                return True
            if not before:
                raise DamagedArchive("the archive ends inside a record")
        return False

    def head(self) -> bytes:
        """Everything up to an empty line."""
        searched = 0
        while (end := self.held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(self.held) - 3)
            if not self.more():
                raise DamagedArchive("a record has no end of its header")
        head, self.held = self.held[:end], self.held[end + 4 :]
        return head

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes, in pieces."""
        while n:
            if not self.held and not self.more():
                raise DamagedArchive("a record is shorter than its Content-Length")
            piece, self.held = self.held[:n], self.held[n:]
            n -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(source, keep_payload: bool = False) -> Iterator[dict]:
    """The records of an open archive in order. ``payload_bytes`` and
    ``payload_digest`` are measured, ``intact`` says that all digests and the
    framing hold; ``payload`` comes with ``keep_payload``."""
    raw, offset = source.read(BLOCK_BYTES), 0
    while raw:
        member = _Member(source, raw)
        head = member.head()
        if not head.startswith(b"WARC/"):
            raise DamagedArchive("a gzip member is no WARC record")
        fields = _fields(head)
        try:
            left = int(fields["content-length"])
        except (KeyError, ValueError):
            raise DamagedArchive("a record has no Content-Length") from None
        block, payload, size, kept = hashlib.sha1(), hashlib.sha1(), 0, []
        http = b"" if fields.get("content-type", "").startswith("application/http") else None
        for piece in member.take(left):
            block.update(piece)
            if http is not None:  # the payload begins after the HTTP header
                http += piece
                if (end := http.find(b"\r\n\r\n")) < 0:
                    continue
                piece, http = http[end + 4 :], None
            payload.update(piece)
            size += len(piece)
            if keep_payload:
                kept.append(piece)
        ending = member.held
        while member.more():
            ending, member.held = member.held[:8], b""
        found = {"block": base64.b32encode(block.digest()).decode(), "payload": base64.b32encode(payload.digest()).decode()}
        told = {k: fields.get(f"warc-{k}-digest", "").removeprefix("sha1:") for k in found}
        revisit = fields.get("warc-type") == "revisit"
        yield {
            "offset": offset,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id", "").strip("<>"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": None if revisit else size,
            "payload_digest": told["payload"] if revisit else found["payload"],
            "intact": ending == b"\r\n\r\n" and told["block"] in ("", found["block"]) and (revisit or told["payload"] in ("", found["payload"])),
        } | ({"payload": b"".join(kept)} if keep_payload else {})
        offset += member.read
        raw = member.raw or source.read(BLOCK_BYTES)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes every page to archives under ``folder`` and returns their
    ``archive`` URIs and numbers of ``records``.

    A null html is an empty payload, a null url becomes the record's own id.
    Repeated rows of the page with the smallest id are all responses. A page
    without an id refers to the response if there is one, and is never
    referred to.
    """
    page = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("key"), F.col(url).alias("url"), F.coalesce(F.encode(html, "utf-8"), F.lit(b"")).alias("payload"))
    page = page.withColumn("sha1", F.sha1("payload"))
    # Only payloads of several pages need to be looked up, and only their digests are shuffled.
    first = page.groupBy("sha1").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
    first = materialize(first.select("sha1", "first"))
    page = page.join(first, "sha1", "left").withColumn("refers_to", F.when(F.coalesce(F.col("key") != F.col("first"), F.col("first").isNotNull()), F.col("first").cast("string")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, size, count = "", None, 0, 0
        finished: list[tuple[str, int]] = []
        try:
            for batch in batches:
                for name, target, payload, sha1, refers_to in zip(*batch.columns):
                    if out is None:
                        uri, size, count = f"{new_file(folder, 'pages')}.warc.gz", 0, 0
                        out = open_output(uri)
                    own = f"urn:page:{name.as_py() or ''}"
                    target = quote(target.as_py() or own, safe="%/:=&?~#+!$,;'@()*[]")
                    told = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                    refers_to = refers_to.as_py() and f"urn:page:{refers_to}"
                    data = record(own, target, b"" if refers_to else payload.as_py(), told, refers_to)
                    out.write(data)
                    size, count = size + len(data), count + 1
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        finished.append((uri, count))
        finally:
            if out is not None:
                out.close()
                finished.append((uri, count))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in finished], pa.string()), pa.array([x[1] for x in finished], pa.int64())], names=["archive", "records"])

    written = page.select("id", "url", "payload", "sha1", "refers_to").mapInArrow(run, "archive string, records long")
    return materialize(written)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row (:data:`RECORDS`) per record of the archives named in the column
    ``archive``. A revisit has the payload size of the record it refers to.
    Where an archive is damaged, its last row says so in ``problem``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "boolean": pa.bool_()}.get(t, pa.string())) for n, t in (x.split() for x in RECORDS.split(", "))])
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows: list[dict] = []
                with open_input(uri) as source:
                    try:
                        for found in read_records(source):
                            rows.append(found | {"archive": uri})
                            if len(rows) == 5000:
                                yield pa.RecordBatch.from_pylist(rows, schema)
                                rows = []
                    except DamagedArchive as error:
                        rows.append({"archive": uri, "intact": False, "problem": str(error)})
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = archives.select("archive")
    tasks = max(1, names.count())
    found = materialize(names.repartition(tasks).mapInArrow(run, RECORDS))
    sizes = found.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_size")).dropDuplicates(["refers_to"])
    revisits = found.filter("record_type = 'revisit'").join(materialize(sizes), "refers_to", "left").withColumn("payload_bytes", F.col("_size"))
    others = found.filter("record_type is null or record_type != 'revisit'")
    return others.unionByName(revisits.select(found.columns))
