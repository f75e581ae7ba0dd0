"""WARC archives as a Spark data source.

``df.write.format("warc")`` writes one HTTP response or revisit record per row
into gzipped WARC files; ``spark.read.format("warc")`` reads them back, a
partition for each file.  Filters on the record type and the header columns are
pushed down: the reader inflates the first bytes of a record, judges its
headers, and jumps over the rest of records that are not wanted by the length
that the gzip member states, as it does over all payloads when the option
``payload`` is false.
"""

from __future__ import annotations

import base64
import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

from metroscope.llm.files import locate

SCHEMA = ("record_type string, record_id string, url string, date string, payload_digest string, "
          "payload_length long, refers_to string, payload binary")
SUFFIX = ".warc.gz"
#: Bytes after which a writer starts another file.
FILE_BYTES = 1 << 28
HEAD = 1 << 12

HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "url": "WARC-Target-URI", "date": "WARC-Date",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pack(row: dict) -> bytes:
    """One record as a gzip member that states its own length (extra field "sl")."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    values = dict(row, payload_digest="sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode())
    lines = ["WARC/1.1", *(f"{name}: {' '.join(str(values[c]).split())}" for c, name in HEADERS.items() if values[c] is not None)]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    record = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write under names that readers ignore; the commit gives the files of successful tasks their names."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = locate(self.path)
        system.create_dir(folder, recursive=True)
        files: list[str] = []
        out = None
        for batch in iterator:
            for at in range(0, len(batch), 256):
                for row in batch.slice(at, 256).to_pylist():
                    if out is None:
                        files.append(f"{folder}/_{uuid.uuid4().hex}")
                        out = system.open_output_stream(files[-1])
                    out.write(pack(row))
                    if out.tell() >= FILE_BYTES:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = locate(self.path)
        for name in (f for m in messages if m for f in m.files):
            folder, _, own = name.rpartition("/")
            system.move(name, f"{folder}/{own[1:]}{SUFFIX}")

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = locate(self.path)
        for name in (f for m in messages if m for f in m.files):
            system.delete_file(name)


@dataclass
class File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality and lists of values on header columns; leaves the rest to Spark."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In) and len(f.attribute) == 1 else None
            if column in HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[File]:
        from pyarrow import fs

        system, folder = locate(self.path)
        found = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [File(f.path) for f in found if f.path.endswith(SUFFIX)] or [File("")]

    def read(self, partition: File) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in self._records(partition.path) if partition.path else ():
            rows.append(row)
            size += len(row["payload"] or b"")
            if size > 1 << 23 or len(rows) == 4096:
                yield self._batch(rows)
                rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_length": pa.int64(), "payload": pa.binary()}
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds.get(n, pa.string())) for n in names]))

    def _records(self, path: str) -> Iterator[dict]:
        system, _ = locate(self.path)
        with system.open_input_file(path) as file:
            end, at = file.size(), 0
            while at < end:
                file.seek(at)
                start = file.read(24 + HEAD)
                if start[:4] != b"\x1f\x8b\x08\x04" or start[12:14] != b"sl":
                    raise ValueError(f"{path}: the record at byte {at} does not state its length")
                size, = struct.unpack("<I", start[16:20])
                inflate = zlib.decompressobj(-15)
                record = inflate.decompress(start[24:], HEAD)
                rest = inflate.unconsumed_tail
                if record.count(b"\r\n\r\n") < 2:  # headers longer than usual
                    record, rest = record + inflate.decompress(rest + file.read(max(size - 24 - HEAD, 0))), b""
                    read_all = True
                else:
                    read_all = False
                head, _, block = record.partition(b"\r\n\r\n")
                row = self._row(_fields(head), block)
                if all(row[c] in values for c, values in self.wanted.items()):
                    if self.payload and row["record_type"] == "response":
                        if not read_all:
                            block += inflate.decompress(rest + file.read(max(size - 24 - HEAD, 0)))
                        row["payload"] = block.partition(b"\r\n\r\n")[2][:row["payload_length"]]
                    yield row
                at += size

    def _row(self, fields: dict[str, str], block: bytes) -> dict:
        row = {c: fields.get(name.lower()) for c, name in HEADERS.items()}
        row["payload_digest"] = base64.b32decode(row["payload_digest"].removeprefix("sha1:")).hex()
        row["payload_length"] = int(_fields(block.partition(b"\r\n\r\n")[0])["content-length"])
        return row | {"payload": None}


class WarcDataSource(DataSource):
    """Options: ``path``, the archive's folder, and ``payload`` (default true), whether payloads are read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to the session."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
