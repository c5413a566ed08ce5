"""Roster export files as they arrive: bytes with their own encoding, header and column order."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.headers import map_header_names
from ..session import ensure_workers_import

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Tried in turn where the declared encoding is missing or wrong; the last one decodes anything.
ENCODINGS = ("utf-8", "windows-1253", "iso-8859-7", "latin-1")
ROSTER_COLUMNS = (
    "registry_number", "first_name", "last_name", "company", "division", "department", "job_title", "job_property", "hire_date",
    "departure_date", "departure_type", "nominal_salary", "grade", "age", "gender", "tax_category", "city", "marital_status",
    "education_level", "contract_type",
)


def decode_export(content: bytes, encoding: str | None) -> str:
    """Text of a file: by its declared encoding if that can decode all of it, else by the first that can."""
    content = content.removeprefix(BYTE_ORDER_MARK)
    for name in ((encoding,) if encoding else ()) + ENCODINGS:
        try:
            return content.decode(name).removeprefix("\ufeff")
        except (UnicodeDecodeError, LookupError):
            continue
    return ""


def export_records(files: DataFrame, separator: str = ";") -> DataFrame:
    """Columns file_id, line_no and fields for every record of every file; the header is record 1.

    ``files`` has file_id, encoding and content.  Quoted fields may hold
    separators and line breaks.  Empty lines are no records.
    """
    ensure_workers_import(files.sparkSession)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for file_id, encoding, content in zip(batch["file_id"], batch["encoding"], batch["content"]):
                text = decode_export(bytes(content), encoding)
                records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=separator) if r]
                yield pd.DataFrame({"file_id": file_id, "line_no": range(1, len(records) + 1), "fields": records})

    return files.select("file_id", "encoding", "content").mapInPandas(parse, "file_id long, line_no long, fields array<string>")


def read_roster_export(files: DataFrame, column_aliases: DataFrame, separator: str = ";") -> DataFrame:
    """Columns file_id, line_no and the roster columns, as text, for every data record of every file.

    Each file's own header maps its columns.  Of several headers for one
    column the leftmost counts; columns that a file lacks are null, and so
    are empty fields.
    """
    records = export_records(files, separator)
    headers = records.filter("line_no = 1").select(F.col("file_id").alias("extract_id"), F.posexplode("fields").alias("pos", "raw_header")).select(
        "extract_id", (F.col("pos") + 1).alias("position"), "raw_header")
    mapped = map_header_names(headers, column_aliases)
    places = mapped.groupBy(F.col("extract_id").alias("file_id")).agg(
        *[F.min(F.when(F.col("canonical_name") == c, F.col("position") - 1)).alias(f"_{c}") for c in ROSTER_COLUMNS])
    value = lambda c: F.when(F.col(f"_{c}").isNotNull(), F.nullif(F.get("fields", F.col(f"_{c}")), F.lit(""))).alias(c)
    return records.filter("line_no > 1").join(places, "file_id").select("file_id", "line_no", *map(value, ROSTER_COLUMNS))
