"""Read ``.xlsx`` workbooks in parallel into rows of text cells.

A workbook is a zip archive and is not splittable, but the format limits a sheet to about a million
rows. Spark distributes the files across tasks, and each task streams their rows in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lower, substring_index

from sunsift.operators.merge import union_all
from sunsift.sources import xlsx
from sunsift.sources.listing import file_name_of, list_files, passed_over

DESIGN_SHEET = "Meta Data"

_FILE_ROWS_SCHEMA = (
    "storage_path string, file_modified_at timestamp, file_length bigint,"
    " row_no int, cells array<string>, failure string"
)
_BATCH_ROWS = 10_000

cloudpickle.register_pickle_by_value(xlsx)


def is_workbook_name(file_name: Column) -> Column:
    """Check whether a file name has a workbook extension, excluding Excel lock files."""
    return lower(file_name).rlike(r"\.xlsx?\z") & ~file_name.startswith("~$")


def extract_file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def read_workbooks(
    spark: SparkSession, *paths: str, sheet_name: str | None = None
) -> DataFrame:
    """Apply :func:`parse_workbooks` to the workbooks at ``paths`` (files, folders or globs).

    Empty or hidden files that Spark skips also get a ``failure`` row.
    """
    listing_df = list_files(spark, *paths).filter(
        is_workbook_name(extract_file_name("storage_path"))
    )
    files_df = spark.read.format("binaryFile").load(list(paths))
    workbooks_df = files_df.filter(is_workbook_name(extract_file_name("path")))
    skipped_df = passed_over(listing_df, workbooks_df.select("path"))
    return union_all([parse_workbooks(workbooks_df, sheet_name), skipped_df])


def parse_workbooks(files_df: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Parse the non-empty rows of ``sheet_name`` (default: the first sheet) in each binary file.

    Returns the file identity columns, ``row_no`` and ``cells``. If a workbook is unreadable or the
    sheet is empty, its output ends with a row that has a ``failure`` message and no cell data.
    """

    def parse_file(content: bytes) -> Iterator[tuple]:
        failure = "The sheet is empty."
        try:
            for row_no, cells in xlsx.Workbook(content).rows(sheet_name):
                failure = None
                yield row_no, cells, None
        except xlsx.WORKBOOK_READ_ERRORS as error:
            failure = f"Unreadable workbook: {error}"
        if failure:
            yield None, None, failure

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, modified_at, length, content in zip(*batch.columns, strict=True):
                rows = parse_file(content.as_py())
                while chunk := list(islice(rows, _BATCH_ROWS)):
                    row_nos, cells, failures = zip(*chunk, strict=True)
                    yield pa.record_batch(
                        {
                            "storage_path": pa.repeat(path, len(chunk)),
                            "file_modified_at": pa.repeat(modified_at, len(chunk)),
                            "file_length": pa.repeat(length, len(chunk)),
                            "row_no": pa.array(row_nos, pa.int32()),
                            "cells": pa.array(cells, pa.list_(pa.string())),
                            "failure": pa.array(failures, pa.string()),
                        }
                    )

    contents_df = files_df.select("path", "modificationTime", "length", "content")
    return contents_df.mapInArrow(parse_batches, _FILE_ROWS_SCHEMA)
