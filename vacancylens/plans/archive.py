"""Move old postings and their skill rows from the live tables to an archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators.materialize import local_table
from vacancylens.plans.maintenance import versioned_bridge, versioned_jobs
from vacancylens.schemas import TABLES, to_ddl
from vacancylens.sources import files

_COPIED, _REMOVED = "_COPIED", "_REMOVED"


class PostingArchive:
    """Archive for the two versioned tables maintained by ``merge_collection``, stored in the same folder.

    Each run copies rows to its own folder before deleting them from the live tables. Marker files record the completion
    of each step. An interrupted run is completed by the next one; until then its rows may exist in both places.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.live_jobs = versioned_jobs(spark, base_path)
        self.live_skills = versioned_bridge(spark, base_path)
        self.path = files.join_path(base_path, "archive")

    def run(self, cut_off: date) -> None:
        """Archive postings created before ``cut_off``. Postings with a null date and orphaned skill rows stay live."""
        self._remove_copied_rows()
        expired_jobs = self.live_jobs.read().filter(F.col("created") < cut_off)
        if expired_jobs.isEmpty():
            return
        run_path = files.join_path(self.path, f"{len(self._runs(_COPIED)):010d}")

        def write_archive(df: DataFrame, name: str) -> None:
            df.withColumn("cut_off", F.lit(cut_off)).write.parquet(
                files.join_path(run_path, name), mode="overwrite"
            )

        write_archive(expired_jobs, "jobs")
        archived_ids = self._scan("jobs", [run_path]).select(
            F.col("id").alias("job_id")
        )
        write_archive(
            self.live_skills.read().join(archived_ids, "job_id", "left_semi"),
            "job_skills",
        )
        files.touch(self.spark, files.join_path(run_path, _COPIED))
        self._remove_copied_rows()

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the archived ``jobs`` and ``job_skills``, each row with the ``cut_off`` of its archive run."""
        run_paths = self._runs(_COPIED)
        return self._scan("jobs", run_paths), self._scan("job_skills", run_paths)

    def whereabouts(self) -> DataFrame:
        """Return each id's live and archived counts of posting rows and skill rows, and its latest ``cut_off``."""
        jobs, job_skills = self.read()
        tables = {
            "n_live": self.live_jobs.read().select("id"),
            "n_archived": jobs.select("id", "cut_off"),
            "n_live_skills": self.live_skills.read().select(
                F.col("job_id").alias("id")
            ),
            "n_archived_skills": job_skills.select(F.col("job_id").alias("id")),
        }
        combined_df, *other_dfs = [
            table.withColumn("table", F.lit(name)) for name, table in tables.items()
        ]
        for df in other_dfs:
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
        return combined_df.groupBy("id").agg(*counts, F.max("cut_off").alias("cut_off"))

    def _remove_copied_rows(self) -> None:
        for run_path in sorted(set(self._runs(_COPIED)) - set(self._runs(_REMOVED))):
            for name, table in (
                ("job_skills", self.live_skills),
                ("jobs", self.live_jobs),
            ):
                archived_df = self._scan(name, [run_path])
                table.merge(
                    archived_df.limit(0),
                    deletes=archived_df.select(*table.key).distinct(),
                )
            files.touch(self.spark, files.join_path(run_path, _REMOVED))

    def _runs(self, marker: str) -> list[str]:
        run_paths = [
            files.join_path(self.path, name)
            for name in files.list_names(self.spark, self.path)
        ]
        return [
            run_path
            for run_path in run_paths
            if files.exists(self.spark, files.join_path(run_path, marker))
        ]

    def _scan(self, name: str, run_paths: list[str]) -> DataFrame:
        schema = to_ddl({**TABLES[name], "cut_off": "date"})
        if not run_paths:
            return local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[files.join_path(run_path, name) for run_path in run_paths]
        )
