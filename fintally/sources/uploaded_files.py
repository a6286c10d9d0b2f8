"""Delimited text files as users upload them, parsed whole.

A file is one row with its bytes, so quoted line breaks, any width, and each
file's own delimiter and encoding are read correctly. Files are small (one
export each) and there are many, so tasks get whole files.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENCODINGS = {"utf-8": "utf-8", "windows-1252": "cp1252", "iso-8859-1": "latin-1"}
DELIMITERS = (",", ";", "\t", "|")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
FILES_PER_BATCH = 50
_PARSED = "problem string, header array<string>, records array<array<string>>"
_CELLS = pa.list_(pa.string())


def parse_records(content: bytes, delimiter: str | None, encoding: str | None) -> list[list[str | None]]:
    """The non-empty records of a file; empty cells are None. Raises ``ValueError`` with the reason if unreadable."""
    codec = ENCODINGS.get((encoding or "utf-8").lower())
    if codec is None:
        raise ValueError(f"unknown encoding {encoding}")
    delimiter = "," if delimiter is None else delimiter
    if delimiter not in DELIMITERS:
        raise ValueError(f"unknown delimiter {delimiter!r}")
    try:
        text = content.removeprefix(BYTE_ORDER_MARK).decode(codec)
    except UnicodeDecodeError:
        raise ValueError(f"bytes that are not {encoding or 'UTF-8'}") from None
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 10))
    # A last record of its own shows whether all quotes are closed: an open one would swallow it.
    *records, last = filter(None, csv.reader(io.StringIO(text + "\nend", newline=""), delimiter=delimiter))
    if last != ["end"]:
        raise ValueError("unclosed quote")
    return [[cell or None for cell in record] for record in records]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, len(whole), FILES_PER_BATCH):
            batch = whole.slice(first, FILES_PER_BATCH)
            problems, headers, records = [], [], []
            for content, delimiter, encoding in zip(*(batch[c].to_pylist() for c in ("content", "delimiter", "encoding")),
                                                    strict=True):
                try:
                    header, *rows = parse_records(content or b"", delimiter, encoding) or [[]]
                    problem = None
                except ValueError as reason:
                    header, rows, problem = [], [], str(reason)
                problems.append(problem)
                headers.append(header)
                records.append(rows)
            kept = [c for c in batch.schema.names if c not in ("content", "delimiter", "encoding")]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in kept], pa.array(problems, pa.string()), pa.array(headers, _CELLS),
                 pa.array(records, pa.list_(_CELLS))], names=[*kept, "problem", "header", "records"])


def parse_files(files: DataFrame) -> DataFrame:
    """One row per file: its keys, header and data records, or the ``problem`` that makes it unreadable."""
    columns = "file_id long, account_id long, kind string, file_name string, uploaded_at timestamp_ntz"
    return files.select("file_id", "account_id", "kind", "file_name", F.col("uploaded_at").cast("timestamp_ntz"),
                        "delimiter", "encoding", "content").mapInArrow(_parse, f"{columns}, {_PARSED}")


def read_upload_folder(spark: SparkSession, path: str, kind: str, account_id: int | None = None) -> DataFrame:
    """The files of a folder as an ``uploaded_files`` table of comma-separated UTF-8 text."""
    missing = F.lit(None).cast("string")
    return spark.read.format("binaryFile").load(path).select(
        F.xxhash64("path").alias("file_id"), F.lit(account_id).cast("long").alias("account_id"), F.lit(kind).alias("kind"),
        F.regexp_extract("path", "[^/]*$", 0).alias("file_name"), missing.alias("delimiter"), missing.alias("encoding"),
        "content", F.col("modificationTime").alias("uploaded_at"))
