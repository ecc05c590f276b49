"""Readers for a dataset folder, which stores each input table as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from vacancylens.schemas import RAW_POSTINGS, TABLES, to_ddl
from vacancylens.sources.files import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema declared in ``vacancylens.schemas.TABLES``."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw postings from Parquet. Drop rows with a null ``pos``, which mark files skipped during ingestion."""
    return (
        spark.read.schema(to_ddl(RAW_POSTINGS)).parquet(str(path)).dropna(subset="pos")
    )


def read_jobs_and_skills(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the jobs table and the job_skills bridge table, which most reports use together."""
    return read_table(spark, data_dir, "jobs"), read_table(
        spark, data_dir, "job_skills"
    )
