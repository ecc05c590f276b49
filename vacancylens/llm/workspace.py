"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vacancylens.session import default_settings
from vacancylens.sources.files import (
    join_path,
    create_work_folder,
    temporary_work_folder,
)

# Upstream shuffle files are never read again once a table is written, so they can be deleted immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """A folder of intermediate Parquet tables.

    Unlike a checkpoint, a table is compressed, supports column pruning and gives the planner size statistics. Joining
    to a stored aggregate also reshuffles both sides, which is the plan shape that AQE skew join handling requires.
    """

    def __init__(self, folder: str):
        self._folder = folder

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write the DataFrame to Parquet and return a scan of the stored table."""
        spark = df.sparkSession
        path = join_path(self._folder, uuid.uuid4().hex)
        with default_settings(spark, SHUFFLE_CLEANUP_CONF):
            df.write.option("parquet.block.size", 16 << 20).parquet(
                path, compression="zstd"
            )
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted on exit."""
    with temporary_work_folder(spark) as folder:
        yield Workspace(folder)


def store_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result in its own work folder so the caller can read it later."""
    return Workspace(create_work_folder(df.sparkSession, purpose)).store(df)
