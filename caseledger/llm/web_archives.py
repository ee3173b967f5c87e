"""Web archives packaged as ZIP files: writing them, and reading records in place.

A package holds ``archive/data.warc.gz``, in which every record is compressed
for itself, and ``indexes/index.cdxj`` with each record's place.  Both members
are stored as they are, so a record is read by seeking to it in the package;
nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.tables import join_small, store

#: Bytes of payload in a package, and records that a task reads at a time.
PACKAGE, RANGE = 32_000_000, 500
_KEY = "urn:record:"


def _file_system(path: str) -> tuple[FileSystem, str]:
    """The store that a path names, and the path in it."""
    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


# ------------------------------------------------------------------ ZIP directories


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's data, from the central directory.

    Sizes and offsets beyond 32 bits come from the ZIP64 records.  Compressed
    members are left out, as they can't be read in place.
    """
    tail_size = min(size, 65_557)  # the end record and the longest comment
    file.seek(size - tail_size)
    tail = file.read(tail_size)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    at = size - tail_size + end
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        file.seek(at - 20)
        (record,) = struct.unpack_from("<8xQ", file.read(20))
        file.seek(record)
        length, start = struct.unpack_from("<40xQQ", file.read(56))
    file.seek(start)
    directory, found, at = file.read(length), {}, 0
    while at < length:
        method, packed, full, name, extra, comment, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        at += 46
        title = directory[at : at + name].decode("utf-8", "replace")
        fields = directory[at + name : at + name + extra]
        while len(fields) >= 4:
            kind, n = struct.unpack_from("<HH", fields)
            if kind == 1:  # in this order, only those that don't fit above
                wide = iter(struct.unpack(f"<{n // 8}Q", fields[4 : 4 + n // 8 * 8]))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            fields = fields[4 + n :]
        at += name + extra + comment
        if method == 0:
            file.seek(offset)
            name, extra = struct.unpack_from("<26xHH", file.read(30))
            found[title] = (offset + 30 + name + extra, packed)
    return found


# ------------------------------------------------------------------ records


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_KEY}{'' if key is None else key}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_KEY}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _key(uri: str | None) -> int | None:
    key = (uri or "").strip("<>").removeprefix(_KEY)
    return int(key) if key else None


def parse_record(data: bytes) -> tuple:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    whole = warc["warc-type"] == "response"
    return (
        _key(warc["warc-record-id"]),
        warc["warc-target-uri"],
        warc["warc-type"],
        _key(warc.get("warc-refers-to")),
        len(payload) if whole else int(_headers(http)["content-length"]),
        _digest(payload) if whole else warc["warc-payload-digest"].removeprefix("sha1:"),
        payload if whole else None,
    )


# ------------------------------------------------------------------ tables


def write_packages(pages: DataFrame, path: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row with page_id, url and html to packages in the new folder ``path``.

    Of rows with equal payloads of ``least`` bytes or more, the one with the
    smallest page_id is written in full, and the others refer to it.  Null html
    is an empty payload; rows without a page_id are always written in full.  A
    package appears under its name only when it is complete, and a task that
    runs again replaces it with the same content.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("payload")), F.lit(0))).first()[0]
    equal = rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("page_id").alias("n"))
    firsts = store(equal.where("n > 1").select("digest", "first"), "payloads")
    named = join_small(rows, firsts, "digest").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
    fs, folder = _file_system(path)
    fs.create_dir(folder)

    def package(table: pa.Table) -> pa.Table:
        data, index = io.BytesIO(), []
        for row in table.sort_by("page_id").to_batches(max_chunksize=100):
            for r in row.to_pylist():
                record = _record(r["page_id"], r["url"], r["payload"], r["refers_to"], date)
                place = {"offset": str(data.tell()), "length": str(len(record)), "filename": "data.warc.gz"}
                index.append(f"{quote(r['url'] or '-', safe=':/')} {''.join(c for c in date if c.isdigit())} {json.dumps(place)}\n")
                data.write(record)
        fs, folder = _file_system(path)
        name = f"{folder}/{table['package'][0].as_py():06d}.wacz"
        part = f"{name}.{uuid.uuid4().hex}.part"
        with fs.open_output_stream(part) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as zip_:
            zip_.writestr(zipfile.ZipInfo("archive/data.warc.gz"), data.getbuffer())
            zip_.writestr(zipfile.ZipInfo("indexes/index.cdxj"), "".join(index))
        fs.move(part, name)
        return pa.table({"package": pa.array([name])})

    dealt = named.withColumn("package", F.pmod(F.xxhash64("page_id", "url"), F.lit(size // PACKAGE + 1)))
    dealt.select("package", "page_id", "url", "payload", "refers_to").groupBy("package").applyInArrow(package, "package string").collect()  # names


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the packages in a folder.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest
    (both of the full payload) and payload (null for records that refer to
    another).  The indexes are read first; their records are then spread over
    tasks, which read only their own ranges.  A folder without packages gives
    an empty table.
    """
    fs, folder = _file_system(path)
    names = sorted(f.path for f in fs.get_file_info(FileSelector(folder)) if f.path.endswith(".wacz"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _file_system(path)
        for batch in batches:
            for name in batch["name"].to_pylist():
                with fs.open_input_file(name) as file:
                    found = members(file, file.size())
                    places = []
                    for index in (m for m in found if m.startswith("indexes/") and m.endswith(".cdxj")):
                        file.seek(found[index][0])
                        for line in file.read(found[index][1]).splitlines():
                            place = json.loads(line.split(b" ", 2)[2])
                            start = found[f"archive/{place['filename']}"][0]
                            places.append({"offset": start + int(place["offset"]), "length": int(place["length"])})
                kind = pa.list_(pa.struct([("offset", pa.int64()), ("length", pa.int64())]))
                ranges = [places[i : i + RANGE] for i in range(0, len(places), RANGE)]
                yield pa.record_batch([pa.array([name] * len(ranges), pa.string()), pa.array(ranges, kind)], names=["name", "ranges"])

    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _file_system(path)
        for batch in batches:
            for name, ranges in zip(batch["name"].to_pylist(), batch["ranges"].to_pylist(), strict=True):
                with fs.open_input_file(name) as file:
                    for i in range(0, len(ranges), 100):
                        rows = [parse_record(file.read_at(r["length"], r["offset"])) for r in ranges[i : i + 100]]
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=columns)

    packages = spark.createDataFrame([(n,) for n in names], "name string").repartition(max(1, len(names)))
    located = packages.mapInArrow(locate, "name string, ranges array<struct<offset: long, length: long>>")
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return located.repartition(max(1, 4 * len(names))).mapInArrow(read, schema)
