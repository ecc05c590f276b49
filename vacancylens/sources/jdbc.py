"""Export jobs and job_skills to a relational database for tools that cannot read Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def replace_jdbc_tables(
    tables: Mapping[str, DataFrame],
    url: str,
    options: Mapping[str, str] | None = None,
    max_connections: int = 8,
) -> None:
    """Overwrite each named database table. The JDBC driver must be on Spark's classpath.

    Each task commits independently, so a task that reruns after committing writes duplicate rows. Disable
    speculative execution for this job, and rerun the job if an executor is lost.
    """
    jdbc_options = {
        "url": url,
        "numPartitions": max_connections,
        "batchsize": 10_000,
        **(options or {}),
    }
    for name, df in tables.items():
        df.write.save(format="jdbc", mode="overwrite", dbtable=name, **jdbc_options)
