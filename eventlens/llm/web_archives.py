"""Converting ARC archives, the format before WARC, and reading WARC archives.

Both formats give each record a header and a declared length, and a payload
may hold anything, even what looks like a header. Compressed archives can't
be split, so Spark streams each through one task, and records are cut out by
their lengths: memory holds a record, not an archive.
"""

from __future__ import annotations

from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventlens.session import write_table

# Fields of a record's header line in each version of the format.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "content_type", "length"],
    b"2": ["url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
BATCH_BYTES = 8_000_000


class _Stream:
    """Lines of one archive, read by line or by length."""

    def __init__(self, lines):
        self.lines, self.rest = lines, None

    def line(self) -> bytes | None:
        """The next line without its line feed; None at the end."""
        if self.rest is not None:
            line, self.rest = self.rest, None
            return line
        return next(self.lines, None)

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, fewer if the archive ends before."""
        parts, left = [], size
        while left > 0 and (line := self.line()) is not None:
            if len(line) >= left:
                parts.append(line[:left])
                self.rest, left = line[left:], 0
            else:
                parts.append(line + b"\n")
                left -= len(line) + 1
        return b"".join(parts)


def _split_http(block: bytes) -> tuple[bytes | None, bytes]:
    head, gap, payload = block.partition(b"\r\n\r\n")
    return (head, payload) if gap and block.startswith(b"HTTP/") else (None, block)


def _arc_records(stream: _Stream):
    fields = ARC_FIELDS[b"1"]
    while (line := stream.line()) is not None:
        values = line.rstrip().rsplit(b" ", len(fields) - 1)  # the URL may be empty or hold blanks
        if line.startswith(b"filedesc://") and values[-1].isdigit():
            about = stream.take(int(values[-1]))
            fields = ARC_FIELDS.get(about[:1], fields)
        elif len(values) == len(fields) and values[-1].isdigit():
            text = {k: v.decode("utf-8", "replace") for k, v in zip(fields, values)}
            size = int(values[-1])
            block = stream.take(size)
            head, payload = _split_http(block)
            yield text["url"], text["ip"], text["date"], text["content_type"], head, payload, len(block) == size


def _warc_records(stream: _Stream):
    while (line := stream.line()) is not None:
        if line.startswith(b"WARC/"):
            fields = {}
            while line := (stream.line() or b"").rstrip(b"\r"):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            size = int(fields.get("content-length", 0))
            block = stream.take(size)
            bare = fields.get("warc-type") == "revisit" and b"\r\n\r\n" not in block
            head, payload = _split_http(block + b"\r\n\r\n" if bare else block)
            get = fields.get
            yield (get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-date"),
                   get("warc-payload-digest"), get("warc-refers-to"), head, payload, len(block) == size)


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        lines = chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches)
        for archive, own in groupby(lines, key=lambda x: x[0]):
            rows, size = [], 0
            for n, record in enumerate(parse(_Stream(line for _, line in own))):
                rows.append((archive, n, *record))
                size += len(record[-2])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], kinds)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], kinds)

    of = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
    kinds = pa.schema([(c.split()[0], of[c.split()[1]]) for c in schema.split(", ")])
    lines = spark.read.text(path, lineSep="\n")
    return lines.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of compressed ARC archives, version 1 or 2 as each archive declares.

    ``head`` has the HTTP header, null for other protocols; ``payload`` is
    what follows. ``complete`` is false where an archive ends inside a
    record. Lines that are no header where one is due are skipped.
    """
    return _read(spark, path, _arc_records, "archive string, number long, url string, ip string, date string, "
                 "content_type string, head binary, payload binary, complete boolean")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of compressed WARC archives. A revisit has a header and an empty payload."""
    return _read(spark, path, _warc_records, "archive string, number long, record_id string, record_type string, url string, "
                 "date string, payload_digest string, refers_to string, head binary, payload binary, complete boolean")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in base 32: five hexadecimal digits make four letters."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(data), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(*parts: Column) -> Column:
    digest = F.md5(F.concat_ws("\n", *parts).cast("binary"))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


def as_warc(records: DataFrame, order: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """ARC records with the fields that WARC adds.

    Adds record_id (made from archive and position, so a second conversion
    gives the same), warc_date, payload_digest, record_type and refers_to. Of
    records with equal payloads of at least ``least_bytes`` bytes, the first
    by ``order`` (else by date) is a response and the others revisit it.
    Ties go to the smaller record id.
    """
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    rows = records.withColumns({
        "record_id": _record_id(F.col("archive"), F.col("number").cast("string"), F.col("url")), "warc_date": date,
        "payload_digest": base32_sha1(F.col("payload")), "bytes": F.length("payload"),
        "order": F.col("date") if order is None else order})
    same = rows.where(F.col("bytes") >= least_bytes).groupBy("payload_digest", "bytes").agg(
        F.min(F.struct("order", "record_id")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    same = write_table(same.select("payload_digest", "bytes", F.col("first.record_id").alias("first_id")), "copies")
    revisits = F.col("first_id") != F.col("record_id")
    return rows.join(same, ["payload_digest", "bytes"], "left").withColumns({
        "record_type": F.when(revisits, "revisit").otherwise(F.when(F.col("head").isNull(), "resource").otherwise("response")),
        "refers_to": F.when(revisits, F.col("first_id"))}).drop("first_id", "order")


def write_warc(records: DataFrame, path: str) -> None:
    """Write what as_warc returns as compressed WARC archives, one for each partition.

    The text writer puts down the bytes as they are; its line end closes the record.
    """
    crlf, gap = F.lit("\r\n").cast("binary"), F.lit("\r\n\r\n").cast("binary")
    head = F.coalesce(F.concat("head", gap), F.lit("").cast("binary"))
    block = F.when(F.col("record_type") == "revisit", head).otherwise(F.concat(head, "payload"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    top = F.concat(
        F.lit("WARC/1.0"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("warc_date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Profile", F.when(F.col("refers_to").isNotNull(), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("Content-Type", F.when(F.col("head").isNotNull(), "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.length("block").cast("string")), F.lit("\r\n\r\n"))
    text = F.concat(top.cast("binary"), "block", crlf).cast("string")
    (records.withColumn("block", block).select(text.alias("value")).write
     .option("lineSep", "\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path))
