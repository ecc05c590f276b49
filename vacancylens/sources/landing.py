"""Read the landing folder (one JSON file per fetched page) as a DataFrame ``(file_name, landed_at, body)``.

Subfolders are scanned recursively, except those whose name starts with '.' or '_'. Pages are identified by file name
alone, so names should be unique. Only files matching the page name pattern are opened, so unrelated files cannot slow
down or break a load.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators.materialize import checkpoint, local_table
from vacancylens.operators.pages import PAGE_NAME_PATTERN
from vacancylens.sources.files import qualify_path
from vacancylens.sources.page_store import PageStore

_ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, modified_micros bigint"
_ENTRIES_PER_BATCH = 10_000
_PAGES_PER_BATCH = 100
_FOLDERS_PER_TASK = 16
_BYTES_PER_TASK = 128 * 2**20

_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
    "maxFileAge": "36500d",
    # Hadoop's checksummed local file system cannot open file names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def scan_raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List and read the folder's files on the executors. ``body`` is null for misnamed, empty and non-UTF-8 files."""
    store = PageStore(qualify_path(spark, folder))
    listing, total_bytes = _list_files(spark, store)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                files = batch.slice(start, _PAGES_PER_BATCH)
                contents = [
                    store.read_path(file["path"]) if file["is_page"] else None
                    for file in files.to_pylist()
                ]
                yield files.append_column("content", pa.array(contents, pa.binary()))

    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _BYTES_PER_TASK)
    )
    files = listing.withColumn("is_page", _is_page()).repartition(n_partitions, "path")
    files = files.mapInArrow(
        read_contents, f"{_ENTRY_SCHEMA}, is_page boolean, content binary"
    )
    return _to_raw_pages(files, F.timestamp_micros("modified_micros"), F.col("content"))


def stream_raw_pages(
    spark: SparkSession, folder: str, max_files_per_batch: int = 1_000_000
) -> DataFrame:
    """Stream the folder's files regardless of age, excluding those returned by ``list_skipped_files``."""
    reader = spark.readStream.options(
        **_STREAM_OPTIONS, maxFilesPerTrigger=max_files_per_batch
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = reader.load(str(folder), "binaryFile", schema)
    # Metadata filters are pushed down to the file listing, before any file is opened.
    pages = files.filter(F.col("_metadata.file_name").rlike(PAGE_NAME_PATTERN))
    return _to_raw_pages(pages, F.col("modificationTime"), F.col("content"))


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the misnamed and empty files, with a null ``body``."""
    listing, _ = _list_files(spark, PageStore(qualify_path(spark, folder)))
    return _to_raw_pages(
        listing.filter(~_is_page()), F.timestamp_micros("modified_micros"), F.lit(None)
    )


def _list_files(spark: SparkSession, store: PageStore) -> tuple[DataFrame, int]:
    """Return all file entries and their total size in bytes. Each directory level is listed in parallel by one job."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in store.entries(path)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist([entry._asdict() for entry in chunk])

    is_subfolder = F.col("is_folder") & ~_file_name().rlike("^[._]")
    folders = local_table(spark, [("",)], "path string")
    n_folders = 1
    levels = []
    total_bytes = 0
    while n_folders:
        level = checkpoint(folders.mapInArrow(list_folders, _ENTRY_SCHEMA))
        n_folders, level_bytes = level.agg(
            F.count_if(is_subfolder), F.sum("size")
        ).first()
        folders = level.filter(is_subfolder).repartition(
            n_folders // _FOLDERS_PER_TASK + 1, "path"
        )
        levels = [*levels, level]
        total_bytes = total_bytes + (level_bytes or 0)
    return reduce(DataFrame.union, levels).filter(~F.col("is_folder")), total_bytes


def _file_name() -> Column:
    return F.substring_index("path", "/", -1)


def _is_page() -> Column:
    return _file_name().rlike(PAGE_NAME_PATTERN) & (F.col("size") > 0)


def _to_raw_pages(files: DataFrame, landed_at: Column, content: Column) -> DataFrame:
    body = F.try_validate_utf8(content.cast("string"))
    return files.select(
        _file_name().alias("file_name"),
        landed_at.alias("landed_at"),
        body.alias("body"),
    )
