"""Incremental ingest: each page file is parsed once, when it lands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vacancylens.operators.pages import page_records, parse_pages, split_corrupt_pages
from vacancylens.plans.load import store_skipped_files
from vacancylens.schemas import RAW_POSTINGS, to_ddl
from vacancylens.session import default_settings
from vacancylens.sources.landing import stream_raw_pages, list_skipped_files
from vacancylens.sources.warehouse import Warehouse
from vacancylens.streaming.job import StreamingJob

_RECORD_SCHEMA = {**RAW_POSTINGS, "status": "string"}


class PageIngest(StreamingJob):
    """Appends the postings of every new file in a landing folder to a Parquet table, exactly once.

    Nothing is deduplicated here: an id's sightings are ordered by file name rather than arrival time, so running
    ``clean_jobs`` on the result matches a full load. Use ``stream_postings`` on ``table_path`` to feed the live tables.
    """

    def __init__(self, spark: SparkSession, folder: str, page_folder: str):
        super().__init__(spark, folder)
        self.page_folder = page_folder
        self.results = Warehouse(spark, folder)

    def run(self) -> None:
        """Ingest the files that have landed since the last run, and save the full list of skipped files."""
        # By default Spark assumes a 4 MB open cost per file, and launches a separate listing task for each new file.
        with default_settings(
            self.spark,
            {
                "spark.sql.files.openCostInBytes": "128k",
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": self.spark.sparkContext.defaultParallelism,
            },
        ):
            self.catch_up(stream_raw_pages(self.spark, self.page_folder))
        _, rejected_files = split_corrupt_pages(self._records())
        _, unread_files = split_corrupt_pages(
            parse_pages(list_skipped_files(self.spark, self.page_folder))
        )
        store_skipped_files(rejected_files.union(unread_files), self.results)

    def read(self) -> DataFrame:
        """Return all ingested postings with their original nested structure."""
        postings, _ = split_corrupt_pages(self._records())
        return postings.drop("status")

    def skipped_files(self) -> DataFrame:
        """Return ``(file_name, reason)`` for the misnamed, corrupt or empty files found by the last run."""
        return self.results.load("skipped_files")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = page_records(parse_pages(stream))
        return (
            records.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self.table_path)
        )

    def _records(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(_RECORD_SCHEMA)).parquet(self.table_path)
