"""Web archives (WARC 1.1) with an index that is written first and read by.

Every record is a gzip member of its own.  Writing returns an index with file,
offset, length, URL and payload digest per record; reading sorts the wanted
records by place and joins neighbouring ones into single byte-range reads.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipscope.llm.files import fresh_name, settled, storage
from clipscope.shipping import ship_package

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = ("page_id long, url string, file string, offset long, length long, payload_bytes long, "
                "payload_digest string, record_type string, refers_to long")
_INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()),
                          ("length", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64())])


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
           digest: str, date: str) -> bytes:
    """One record, compressed.  A revisit has the HTTP header alone, with the full payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=_URI)}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: {_name(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + pack.flush()


_URI = "%/:?#[]@!$&'()*+,;=~-._"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(member: bytes) -> dict:
    """What one compressed record says; ``payload`` is null for a revisit."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or _sha1(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": _page(fields.get("WARC-Refers-To")), "payload_digest": digest, "payload_bytes": size,
            "payload": None if revisit else payload}


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, bytes_per_file: int = 1 << 30) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) below ``folder`` and return the written index.

    The payload is the html in UTF-8 (null: empty).  Of pages with equal
    payloads of at least ``least_bytes``, the one with the largest id holds the
    payload and the others are revisits of it; rows that repeat that id hold it
    too, and a page without id is a revisit of one that has an id.  A null URL
    is written as ``about:blank``.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    target = f"{folder.rstrip('/')}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    name, at = fresh_name(target, ".warc.gz"), 0
                    system, path = storage(name)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                payload, revisit = (row["html"] or "").encode(), row["revisit"]
                digest = base64.b32encode(row["digest"]).decode()
                refers = row["holder"] if revisit else None
                member = record(row["page_id"], row["url"], payload, refers, revisit, digest, date)
                out.write(member)
                rows.append({"page_id": row["page_id"], "url": row["url"], "file": name, "offset": at,
                             "length": len(member), "payload_bytes": len(payload), "payload_digest": digest,
                             "record_type": "revisit" if revisit else "response", "refers_to": refers})
                at += len(member)
                if at >= bytes_per_file:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_ARROW)
        if out:
            out.close()

    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.unhex(F.sha1(html)).alias("digest"))
    holders = (keyed.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
               .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
               .where("copies > 1").drop("copies"))
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    joined = keyed.join(holders, "digest", "left").withColumn("revisit", revisit)
    return settled(joined.mapInArrow(write, INDEX_SCHEMA), f"{folder.rstrip('/')}/index")


def read_records(index: DataFrame, gap: int = 1 << 16, most: int = 8 << 20) -> DataFrame:
    """The records that ``index`` rows name, from the archives.

    Records of a file that lie at most ``gap`` bytes apart are read at once, up
    to about ``most`` bytes.  ``url`` is as in the record, with odd characters escaped.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for file, begin, end, members in ranges(batch.to_pylist(), gap, most):
                if file != name:
                    system, path = storage(file)
                    name, source = file, system.open_input_file(path)
                data = source.read_at(end - begin, begin)
                rows = [parse_record(data[a - begin: a - begin + n]) for a, n in members]
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    places = index.select("file", "offset", "length")
    return (places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD_SCHEMA))


RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")
_RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload", pa.binary())])


def ranges(places: list[dict], gap: int, most: int) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Byte ranges to read (file, begin, end) and the records in each, from places in ascending order."""
    file, begin, end, members = None, 0, 0, []
    for p in places:
        if members and (p["file"] != file or p["offset"] > end + gap or p["offset"] + p["length"] - begin > most):
            yield file, begin, end, members
            members = []
        if not members:
            file, begin = p["file"], p["offset"]
        end = p["offset"] + p["length"]
        members.append((p["offset"], p["length"]))
    if members:
        yield file, begin, end, members
