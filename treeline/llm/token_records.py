"""Length-delimited binary files of token ids, with an offset index beside each.

A data file is a run of records, each framed as
    length of the payload   unsigned 64-bit
    masked CRC-32 of those eight bytes   unsigned 32-bit
    payload
    masked CRC-32 of the payload   unsigned 32-bit
all little-endian. A payload is one byte for the width of an id (2 or 4), one
that is 1 if the document has an id, its 64-bit id, and the token ids. The index
file holds the 64-bit offset of every record and the data file's size, so that a
reader can fetch records in any order. Masking rotates a checksum and adds a
constant, which keeps checksums of data that holds checksums apart.

Files are written by the tasks themselves through the file system that the
folder's address names, under a name that only a finished file gets.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.store import new_folder, written
from treeline.llm.wordids import default_tokenizer, word_ids

MASK_DELTA = 0xA282EAD8
FILES = "file int, path string, n_records bigint, n_tokens bigint, n_bytes bigint"
RECORDS = "doc_id bigint, start bigint, ids binary"
READ_BYTES = 8_000_000


def file_system(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder or file as Spark names it.

    Spark's connectors have schemes of their own for stores that Python knows by
    another name.
    """
    for spark_name, python_name in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "/dbfs/")):
        if address.startswith(spark_name):
            address = python_name + address.removeprefix(spark_name).lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(address)


def masked_crc(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_frame(source) -> bytes | None:
    """The next payload of an open file, or None at its end."""
    head = source.read(12)
    if not head:
        return None
    length, check = struct.unpack("<QI", head)
    if check != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    payload, check = source.read(length), source.read(4)
    if len(payload) != length or check != struct.pack("<I", masked_crc(payload)):
        raise ValueError("damaged record")
    return payload


def _payload(doc_id: int | None, ids: bytes) -> bytes:
    wide = np.frombuffer(ids, "<u4")
    width = 2 if wide.max(initial=0) < 1 << 16 else 4
    head = struct.pack("<BBq", width, doc_id is not None, doc_id or 0)
    return head + (wide.astype("<u2").tobytes() if width == 2 else ids)


def _parse(payload: bytes) -> tuple[int | None, bytes]:
    width, has_id, doc_id = struct.unpack_from("<BBq", payload)
    ids = payload[10:] if width == 4 else np.frombuffer(payload, "<u2", offset=10).astype("<u4").tobytes()
    return doc_id if has_id else None, ids


def write_records(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes every document's ids and ``end_id``, in ascending doc_id order.

    Returns the list of files, in order and already stored: file, path,
    n_records, n_tokens, n_bytes. A null or empty text is the end id alone, rows
    without a doc_id come first, and repeated rows are records of their own.
    An empty table makes no files.
    """
    path = tokenizer or default_tokenizer()
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        number = TaskContext.get().partitionId()
        name = posixpath.join(root, f"part-{number:06d}")
        attempt = f"{name}.{uuid.uuid4().hex}"
        offsets, tokens, at, out = [], 0, 0, None
        for batch in batches:
            out = out or system.open_output_stream(f"{attempt}.records")
            doc_ids = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for doc_id, ids in zip(doc_ids, word_ids(path).encode(batch["text"])):
                record = frame(_payload(doc_id, ids + end))
                out.write(record)
                offsets.append(at)
                at += len(record)
                tokens += len(ids) // 4 + 1
        if out is None:
            return
        out.close()
        with system.open_output_stream(f"{attempt}.index") as index:
            index.write(np.array([*offsets, at], "<u8").tobytes())
        for kind in ("index", "records"):
            system.move(f"{attempt}.{kind}", f"{name}.{kind}")
        yield pd.DataFrame({
            "file": [number], "path": f"{folder}/{posixpath.basename(name)}",
            "n_records": [len(offsets)], "n_tokens": [tokens], "n_bytes": [at],
        })

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInPandas(write, FILES), "record-files")


def read_records(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all records before it) and ids of every record.

    ``files`` is what :func:`write_records` returns. ``ids`` is binary, an
    unsigned 32-bit little-endian number each. Damaged records raise an error.
    """
    # One row per file, a few hundred bytes each however much they hold.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                system, root = file_system(f"{path}.records")
                rows, size = [], 0
                with system.open_input_stream(root, buffer_size=1 << 20) as source:
                    while (payload := read_frame(source)) is not None:
                        doc_id, ids = _parse(payload)
                        rows.append((doc_id, start, ids))
                        start += len(ids) // 4
                        size += len(ids)
                        if size > READ_BYTES:
                            yield _rows(rows)
                            rows, size = [], 0
                yield _rows(rows)

    return listed.repartition(max(1, files.count()), "file").mapInPandas(read, RECORDS)


def _rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64", "start": "int64"})


def fetch(path: str, record: int) -> tuple[int | None, np.ndarray]:
    """One record of a file by its number, found through the index."""
    system, root = file_system(path)
    with system.open_input_file(f"{root}.index") as index:
        index.seek(8 * record)
        (offset,) = struct.unpack("<Q", index.read(8))
    with system.open_input_file(f"{root}.records") as source:
        source.seek(offset)
        doc_id, ids = _parse(read_frame(source))
    return doc_id, np.frombuffer(ids, "<u4")


def export(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the documents to a new shared folder; see :func:`write_records`."""
    return write_records(docs, new_folder(docs.sparkSession, "records"), tokenizer)
