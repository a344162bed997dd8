"""Web archives: write pages as WARC records, and read archives in parallel.

Every record is a gzip member of its own, as archives in the wild are.  A
payload that occurs more than once is stored with the page of the smallest id;
the others are ``revisit`` records that refer to it.

The reader splits files by byte ranges.  A task looks in its range for bytes
that may begin a gzip member, and accepts those whose header and first bytes
decode to a WARC record.  It owns every record that starts in its range and
reads on past the end to finish the last one.

Folders are URIs that pyarrow can open (a shared disk, HDFS, an object store).
Defined results: a null payload is empty; rows that repeat a page id are
records of their own; a null url is left out.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartolog.operators.joins import skew_split_join
from cartolog.session import stored

#: Bytes of an archive that one task looks through.
RANGE_BYTES = 16 << 20
_READ = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1.1\r\n"
RECORD_TYPE = "id long, url string, record_type string, refers_to long, payload_digest string, payload binary, file string, offset long"


def _record(page: int, url: str | None, digest: str, refers_to: int | None, payload: bytes) -> bytes:
    """A compressed record; ``digest`` is the payload's SHA-1 in base32."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {url}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url and "".join(c for c in url if c not in "\r\n"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": str(page),
        "WARC-Refers-To-Page-ID": None if refers_to is None else str(refers_to),
        "Content-Type": "text/html",
        "Content-Length": str(len(payload)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(_VERSION + head.encode() + b"\r\n" + payload + b"\r\n\r\n") + packer.flush()


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]):
        store, base = fs.FileSystem.from_uri(folder)
        # A name of its own for each attempt: only files that a finished task reports are read.
        path, size, out = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page, url, sha, refers_to, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = _record(page, url, base64.b32encode(bytes.fromhex(sha)).decode(), refers_to, (payload or "").encode() if refers_to is None else b"")
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path.rsplit("/", 1)[1]]), pa.array([size])], ["file", "size"])

    return run


def write_warc(pages: DataFrame, folder: str, least_revisit: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write every page as a record; returns the archives as (file, size).

    Equal payloads of at least ``least_revisit`` bytes are stored once.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.sha1(payload.cast("binary")).alias("sha"), F.octet_length(payload).alias("n"), payload.alias("payload"))
    first = stored(rows.where(F.col("n") >= least_revisit).groupBy("sha").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "payloads")
    joined = skew_split_join(rows, first, "sha", "left")
    refers_to = F.when(F.col("page") > F.col("first"), F.col("first"))
    records = joined.select("page", "url", "sha", refers_to.alias("refers_to"), F.when(refers_to.isNull(), F.col("payload")).alias("payload"))
    return stored(records.mapInArrow(_write(folder), "file string, size long"), "archives")


class _Members:
    """Gzip members of a file that begin in a byte range."""

    def __init__(self, source, size: int):
        self.source, self.size = source, size

    def read(self, at: int, n: int) -> bytes:
        self.source.seek(at)
        return self.source.read(min(n, self.size - at))

    def is_record(self, at: int) -> bool:
        """Whether a gzip member with a WARC header begins here."""
        try:
            return zlib.decompressobj(31).decompress(self.read(at, 4096), len(_VERSION)).startswith(b"WARC/")
        except zlib.error:
            return False

    def find(self, start: int, end: int) -> int | None:
        """The first record that begins in the range."""
        at = start
        while at < end:
            # Two bytes more than a block, for a mark across its border.
            block = self.read(at, min(_READ, end - at) + len(_MAGIC) - 1)
            hit = block.find(_MAGIC)
            while hit >= 0:
                if self.is_record(at + hit):
                    return at + hit
                hit = block.find(_MAGIC, hit + 1)
            at += _READ
        return None

    def decode(self, at: int) -> tuple[bytes, int]:
        """The member at a position, and where it ends."""
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            data = self.read(at, _READ)
            if not data:
                raise ValueError(f"the record that ends at byte {at} is cut off")
            parts.append(unpacker.decompress(data))
            at += len(data) - len(unpacker.unused_data)
        return b"".join(parts), at


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, with lower-case names, and payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[: int(fields["content-length"])]


def _read_ranges(folder: str):
    def run(batches: Iterator[pa.RecordBatch]):
        store, base = fs.FileSystem.from_uri(folder)
        names = [f.split()[0] for f in RECORD_TYPE.split(", ")]
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string(), pa.int64())

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for file, size, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{base}/{file}") as source:
                    members, rows, held = _Members(source, size), [], 0
                    at = members.find(start, end)
                    while at is not None and at < end:
                        raw, after = members.decode(at)
                        fields, payload = parse_record(raw)
                        refers_to = fields.get("warc-refers-to-page-id")
                        page = fields.get("warc-page-id")
                        rows.append((page and int(page), fields.get("warc-target-uri"), fields["warc-type"], refers_to and int(refers_to), fields.get("warc-payload-digest", "").removeprefix("sha1:"), payload, file, at))
                        held += len(payload)
                        if held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                        at = after if after < size else None
                    if rows:
                        yield batch_of(rows)

    return run


def read_warc(spark: SparkSession, archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives (file, size) in a folder, as in RECORD_TYPE."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = archives.select("file", "size", F.explode(starts).alias("start")).withColumn("end", F.least(F.col("start") + range_bytes, "size"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "file", "start").mapInArrow(_read_ranges(folder), RECORD_TYPE)


def payload_sizes(records: DataFrame) -> DataFrame:
    """The records without payloads; ``payload_bytes`` is the size of the full payload, also for revisits."""
    records = stored(records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"), "records")
    key = F.concat_ws(" ", F.coalesce("refers_to", "id"), "payload_digest")
    responses = records.where("record_type = 'response'")
    sizes = responses.groupBy(key.alias("key")).agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes").withColumn("key", key)
    return responses.unionByName(skew_split_join(revisits, sizes, "key", "left").drop("key"))
