"""A Spark data source for WARC archives: ``format("warc")``.

Every record is a gzip member of its own, as the format asks, so other tools can
read single records of an archive. The reader passes a record's payload on in
chunks while it reads, and never holds a whole record.

Archives can lie in any store that PyArrow reaches (local and shared folders, HDFS,
S3, Google Cloud Storage). Every task writes to a file of its own, which gets its
final name once all tasks are done; readers skip the others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

CHUNK_BYTES = 1 << 20
READ_BYTES = 1 << 16
RECORD_END = "\r\n\r\n"

CHUNK_SCHEMA = ("record_id STRING, record_type STRING, target_uri STRING, refers_to STRING, chunk INT, payload BINARY, "
                "payload_bytes LONG, payload_digest STRING, is_last BOOLEAN")
_NAMES = [column.split()[0] for column in CHUNK_SCHEMA.split(", ")]
_TYPES = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path:
        # Hadoop also writes local paths as file:/folder.
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


class WarcSource(DataSource):
    """Reads chunks of records; writes a binary column of whole records, each of
    them without the blank line at its end. With the option ``payload`` set to
    ``false``, chunks come without their bytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return CHUNK_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _ArchiveReader(self.options["path"], self.options.get("payload", "true") != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added: use mode append")
        return _ArchiveWriter(self.options["path"])


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class _ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = _store(self.path)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if out is None:
                store.create_dir(folder)
                out = store.open_output_stream(f"{folder}/_{name}", compression=None)
            for record in batch.column(0):
                out.write(gzip.compress(record.as_py() + RECORD_END.encode(), 6))
        if out is None:
            return _Written(None)
        out.close()
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        store, folder = _store(self.path)
        store.create_dir(folder)
        for name in (m.name for m in messages if m and m.name):
            store.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_Written | None]) -> None:
        """Files without their final name are never read, so they can stay."""


class _ArchiveReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload

    def partitions(self) -> list[InputPartition]:
        store, path = _store(self.path)
        found = store.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(path))
        # Spark wants at least one part.
        return [InputPartition(f.path) for f in files if f.is_file and f.base_name[0] not in "_."] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        records, rows, held = RecordReader(self.with_payload), [], 0
        # Archives that end in .gz are decompressed on the way.
        with _store(self.path)[0].open_input_stream(partition.value) as stream:
            while data := stream.read(READ_BYTES):
                for row in records.feed(data):
                    rows.append(row)
                    held += len(row[5] or b"")
                if held > 8 * CHUNK_BYTES or len(rows) > 5000:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _TYPES)], names=_NAMES)


class RecordReader:
    """Takes an archive's bytes in parts of any length and gives its chunks."""

    def __init__(self, with_payload: bool):
        self.with_payload, self.held, self.left, self.skip = with_payload, b"", None, 0
        self.origin, self.number, self.size, self.hash = None, 0, 0, None

    def feed(self, data: bytes) -> Iterator[tuple]:
        self.held += data
        while True:
            if self.skip:
                cut = min(self.skip, len(self.held))
                self.held, self.skip = self.held[cut:], self.skip - cut
            if self.left is None:
                end = self.held.find(RECORD_END.encode())
                if end < 0:
                    return
                self.begin(self.held[:end].decode("utf-8", "replace"))
                self.held = self.held[end + 4 :]
            if len(self.held) < min(self.left, CHUNK_BYTES):
                return
            part, self.held = self.held[: min(self.left, CHUNK_BYTES)], self.held[min(self.left, CHUNK_BYTES) :]
            self.left -= len(part)
            yield self.chunk(part)
            if not self.left:
                self.left, self.skip = None, 4

    def begin(self, head: str) -> None:
        self.fields = {k.lower(): v for k, v in re.findall(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", head, re.M)}
        get, segment = self.fields.get, int(self.fields.get("warc-segment-number", 1))
        self.left, self.fresh = int(get("content-length", 0)), segment == 1
        self.split = "warc-segment-number" in self.fields
        self.total = "warc-segment-total-length" in self.fields
        if self.fresh:
            self.origin, self.segment, self.number, self.size, self.hash = get("warc-record-id"), 1, 0, 0, hashlib.sha1()
            self.first = self.fields
        elif (get("warc-segment-origin-id"), segment) != (self.origin, self.segment + 1):
            self.origin, self.number, self.hash, self.first = get("warc-segment-origin-id"), segment - 1, None, self.fields
        self.segment = segment

    def chunk(self, part: bytes) -> tuple:
        if self.fresh and self.first.get("content-type", "").startswith("application/http"):
            part = part.partition(RECORD_END.encode())[2]
        self.fresh, self.number, self.size = False, self.number + 1, self.size + len(part)
        get, last = self.first.get, not self.left and (self.total or not self.split)
        if self.hash:
            self.hash.update(part)
        found = base64.b32encode(self.hash.digest()).decode() if self.hash else None
        if get("warc-type") == "revisit":
            found = get("warc-payload-digest", "").removeprefix("sha1:") or None
        return (self.origin, get("warc-type"), get("warc-target-uri"), get("warc-refers-to"), self.number,
                part if self.with_payload else None, self.size if self.hash else None, found, last)
