"""Alerts for new offers with salaries well above their country's median."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vacancylens.analytics.salaries import country_benchmarks
from vacancylens.operators.cleaning import clean_sightings, drop_null_ids
from vacancylens.schemas import JOBS, to_ddl, select_fields
from vacancylens.sources.files import join_path, qualify_path
from vacancylens.streaming.job import StreamingJob

_OFFER_COLUMNS = ("id", "country", "salary_min", "salary_max")
_ALERT_SCHEMA = {
    **select_fields(JOBS, (*_OFFER_COLUMNS, "salary_eur")),
    "country_median": "double",
}


class SalaryAlerts(StreamingJob):
    """Appends an alert for each employer-stated salary of at least ``factor`` times its country's median in ``jobs``.

    Postings already in ``jobs`` are excluded. Alerts are deduplicated by offer, so a revised offer can alert again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, jobs: DataFrame, factor: float = 1.5
    ):
        super().__init__(spark, folder)
        self.jobs = jobs
        self.known_ids_path = qualify_path(spark, join_path(folder, "known_ids"))
        self.benchmarks = country_benchmarks(jobs)
        self.factor = factor

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(_ALERT_SCHEMA)).parquet(self.table_path)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stated_offers = clean_sightings(drop_null_ids(stream)).filter(
            ~F.col("salary_is_predicted")
        )
        ratio = F.round(F.col("salary_eur") / F.col("country_median"), 6)
        outliers = (
            stated_offers.join(self.benchmarks, "country")
            .filter(ratio >= self.factor)
            .select(*_ALERT_SCHEMA)
        )
        alerts = outliers.dropDuplicates(list(_OFFER_COLUMNS)).join(
            self._store_known_ids(), "id", "left_anti"
        )
        return alerts.writeStream.format("parquet").option("path", self.table_path)

    def _store_known_ids(self) -> DataFrame:
        """Save known ids as a bucketed, sorted table at startup, so that each micro-batch shuffles only its alerts."""
        table_name = f"vacancylens_known_ids_{hashlib.sha256(self.known_ids_path.encode()).hexdigest()[:16]}"
        buckets = self.spark.sparkContext.defaultParallelism
        writer = (
            self.jobs.select("id")
            .repartition(buckets, "id")
            .write.bucketBy(buckets, "id")
            .sortBy("id")
        )
        writer.saveAsTable(table_name, "parquet", "overwrite", path=self.known_ids_path)
        return self.spark.table(table_name)
