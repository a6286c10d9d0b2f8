"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCOUNTS = "accounts"
STATEMENT_UPLOADS = "statement_uploads"
STATEMENT_LINES = "statement_lines"
EXPENSE_ENTRIES = "expense_entries"
HOLDINGS = "holdings"
UPLOADED_FILES = "uploaded_files"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Parquet keeps column pruning and filter pushdown available."""
    return spark.read.parquet(table_path(folder, name))


def table_stream_path(folder: str, name: str) -> str:
    """A glob matching the table's file(s), usable as a streaming file source path."""
    path = table_path(folder, name)
    # A glob lets the file stream source accept a single file as well as a folder.
    return path[:-1] + "[" + path[-1] + "]"
