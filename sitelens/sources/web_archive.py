"""Reading WARC files, as web crawlers write them, into capture rows.

Spark's text reader unpacks the files and cuts them where a record starts, so no
task holds a whole file.  Record lengths tell where such a cut lies inside a
page; the pieces are joined again.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.session import materialize

#: Every record starts with this and the rest of the version.
START = "WARC/1."

RECORD = T.StructType([T.StructField(name, T.StringType()) for name in ("file", "kind", "record_id", "url", "date", "refers_to", "refers_url", "refers_date")])
RECORD = RECORD.add("status", T.IntegerType()).add("html", T.StringType())


def headers(block: bytes) -> dict[str, str]:
    """Named fields of a header block, by lower-case name; folded lines are joined."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines()
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) > 0:
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            break
        out.append(body[end + 2 : end + 2 + size])
        at = end + size + 4
    return b"".join(out)


def page_of(answer: bytes) -> tuple[int | None, str | None]:
    """Status and text of a stored HTTP answer; no text if it can't be unpacked or
    is not text by its own statement."""
    head, _, body = answer.partition(b"\r\n\r\n")
    found, fields = re.match(rb"HTTP/\S+ +(\d{3})", head), headers(head)
    status = int(found[1]) if found else None
    kind = fields.get("content-type", "text/html").lower()
    if not re.match(r"text/|.*(html|xml)", kind):
        return status, None
    try:
        if "chunked" in fields.get("transfer-encoding", "").lower():
            body = _unchunked(body)
        if (packed := fields.get("content-encoding", "identity").lower()) in ("gzip", "x-gzip"):
            body = gzip.decompress(body)
        elif packed == "deflate":
            body = zlib.decompress(body)
        elif packed != "identity":
            return status, None
        charset = re.search(r"charset=[\"']?([^\s;\"']+)", kind)
        return status, body.decode(charset[1] if charset else "utf-8", "replace")
    except (ValueError, LookupError, OSError, EOFError, zlib.error):
        return status, None


def whole_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """File, fields and content of each record, from the pieces between the places
    where ``START`` stands.  A record that its file cuts short is left out."""
    file, held, missing = None, [], None
    for name, piece in pieces:
        if name != file or missing is not None and missing <= 0:
            file, held, missing = name, [piece], None
        else:
            held.append(START.encode() + piece)
            missing = missing and missing - len(held[-1])
        if missing is None:
            # The fields may be cut too, so they are read once their end is there.
            begun = b"".join(held)
            head, end, _ = begun.partition(b"\r\n\r\n")
            if not end:
                continue
            fields = headers(head)
            length = int(fields.get("content-length", 0))
            missing = len(head) + len(end) + length - len(begun)
        if missing <= 0:
            yield name, fields, b"".join(held).partition(b"\r\n\r\n")[2][:length]


def _records(batches):
    def pieces():
        for batch in batches:
            yield from zip(batch.column("file").to_pylist(), batch.column("piece").to_pylist())

    for file, fields, content in whole_records(pieces()):
        kind = fields.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        status, html = page_of(content) if kind == "response" else (None, None)
        row = {
            "file": file, "kind": kind, "status": status, "html": html, "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri", "").strip("<>"), "date": fields.get("warc-date"), "refers_to": fields.get("warc-refers-to"),
            "refers_url": fields.get("warc-refers-to-target-uri"), "refers_date": fields.get("warc-refers-to-date"),
        }
        yield pa.RecordBatch.from_pylist([row], schema=ARROW_RECORD)


ARROW_RECORD = pa.schema([(f.name, pa.int32() if f.name == "status" else pa.string()) for f in RECORD])


def read_web_archives(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Captures in the ``*.warc.gz`` files of ``root``, which has one folder per site.

    One row per response or revisit record: ``site, url, fetched_at, status, html``.
    A revisit has the status and text of the record it refers to, by its id or else by
    address and date; null if that is not in the site's files.  The records are
    written to ``folder`` once.
    """
    files = spark.read.option("lineSep", START).option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").text(root)
    pieces = files.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    read = pieces.mapInArrow(_records, RECORD).withColumn("site", F.url_decode(F.replace(F.element_at(F.split("file", "/"), -2), F.lit("+"), F.lit("%2B"))))
    records = materialize(read, f"{folder}/records")
    stored, again = records.filter("kind = 'response'"), records.filter("kind = 'revisit'")
    place = F.concat_ws(" ", "url", "date")
    names = stored.select("site", "record_id", F.explode(F.array("record_id", place)).alias("name")).groupBy("site", "name").agg(F.min("record_id").alias("record_id"))
    wanted = again.select("site", "url", "date", F.coalesce("refers_to", F.concat_ws(" ", "refers_url", "refers_date")).alias("name"))
    wanted = wanted.join(names, ["site", "name"], "left").drop("name")
    first = stored.join(wanted.select("site", "record_id"), ["site", "record_id"], "left_semi").groupBy("site", "record_id").agg(F.min(F.struct("status", "html")).alias("page"))
    revisits = wanted.join(first, ["site", "record_id"], "left").select("site", "url", "date", "page.status", "page.html")
    rows = stored.select("site", "url", "date", "status", "html").unionByName(revisits)
    return rows.select("site", "url", F.col("date").try_cast("timestamp").alias("fetched_at"), "status", "html")
