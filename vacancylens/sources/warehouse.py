"""Storage for a study's catalog tables and results."""

import hashlib
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.schemas import TABLES, to_ddl
from vacancylens.sources import files
from vacancylens.sources.dataset import read_table, table_path

_ID_COLUMNS = {"jobs": "id", "job_skills": "job_id"}
_LAYOUT_MARKER = "_buckets_"
_REPLACED_MARKER = "_replaced_"


def resolve_dataset_path(spark: SparkSession, folder: str) -> str:
    """Return the active dataset path in a warehouse's ``tables`` folder. Any other folder is returned unchanged."""
    n_replacements = _count_replacements(spark, folder)
    return _get_slot_path(folder, n_replacements) if n_replacements else str(folder)


class Warehouse:
    """A folder containing the catalog tables ``jobs`` and ``job_skills``, along with saved results.

    The tables are external, so a session with an empty catalog can recover them by registering them again. Writes
    alternate between two dataset folders in ``tables``, so a replacement never overwrites the active data.
    If ``namespace`` is omitted, it is derived from the folder path. Concurrent writers are not supported.

    If ``buckets`` is set, both tables are bucketed by posting id, so reports can join them without a shuffle. The
    bucket count is persisted in the folder when the tables are first registered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespace: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.namespace = (
            namespace
            or f"vacancylens_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        self.buckets = buckets
        if not re.fullmatch(r"\w+", self.namespace, re.ASCII):
            raise ValueError(f"not a namespace: {namespace!r}")

    @classmethod
    def in_work_folder(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """A new, empty warehouse under ``spark.checkpoint.dir``."""
        return cls(spark, files.create_work_folder(spark, purpose))

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return files.join_path(self.folder, *parts)

    def declare_tables(self) -> None:
        """Register the namespace and both tables in the catalog if they don't exist. Existing data is preserved."""
        self._declare_namespace()
        buckets = self._stored_buckets()
        dataset_path = resolve_dataset_path(self.spark, self.path("tables"))
        for name, id_column in _ID_COLUMNS.items():
            path = table_path(dataset_path, name)
            bucket_clause = (
                f"CLUSTERED BY ({id_column}) INTO {buckets} BUCKETS" if buckets else ""
            )
            files.make_folder(self.spark, path)
            if self.spark.catalog.tableExists(self.table_name(name)):
                self.spark.sql(
                    f"ALTER TABLE {self.table_name(name)} SET LOCATION {_to_sql_literal(path)}"
                )
            else:
                self.spark.sql(f"""
                    CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({to_ddl(TABLES[name])})
                    USING parquet {bucket_clause} LOCATION {_to_sql_literal(path)}
                """)

    def table_name(self, name: str) -> str:
        """Return the quoted, namespace-qualified table name for use in SQL."""
        return f"`{self.namespace}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        """Read a registered table by name."""
        return self.spark.table(self.table_name(name))

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return ``jobs`` and ``job_skills``, registering them in the catalog first if needed."""
        self.declare_tables()
        return self.table("jobs"), self.table("job_skills")

    def replace_tables(
        self, jobs: DataFrame, job_skills: DataFrame | Callable[[DataFrame], DataFrame]
    ) -> None:
        """Fully overwrite and register both tables, so that reruns are idempotent.

        ``job_skills`` may be a callable that takes the newly written jobs. A single marker file commits both tables
        after both are written, so a failure leaves the previous version active. Columns are matched by name.
        """
        self._declare_namespace()
        version = _count_replacements(self.spark, self.path("tables")) + 1
        dataset_path = _get_slot_path(self.path("tables"), version)
        stored_jobs = self._write_table(jobs, dataset_path, "jobs")
        self._write_table(
            job_skills(stored_jobs) if callable(job_skills) else job_skills,
            dataset_path,
            "job_skills",
        )
        files.touch(self.spark, self.path("tables", f"{_REPLACED_MARKER}{version}"))
        self.declare_tables()

    def save(self, df: DataFrame, name: str, *parts: str) -> DataFrame:
        """Write a result as Parquet, overwriting the previous run's output, and read it back."""
        path = self.path(name, *parts)
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def load(self, *parts: str) -> DataFrame:
        """Read a saved result."""
        return self.spark.read.parquet(self.path(*parts))

    def _declare_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION {_to_sql_literal(self.path('tables'))}"
        )
        if unquote(
            self.spark.catalog.getDatabase(f"`{self.namespace}`").locationUri
        ) != self.path("tables"):
            raise ValueError(
                f"the namespace {self.namespace} belongs to another folder than {self.folder}"
            )

    def _write_table(self, df: DataFrame, dataset_path: str, name: str) -> DataFrame:
        path = table_path(dataset_path, name)
        df = df.select(
            *[
                F.col(column).cast(data_type)
                for column, data_type in TABLES[name].items()
            ]
        )
        if buckets := self._stored_buckets():
            # Bucketed writes must go through the catalog. Dropping an external table keeps its data files.
            temp_table = self.table_name(f"draft_{uuid.uuid4().hex}")
            writer = df.repartition(buckets, _ID_COLUMNS[name]).write.bucketBy(
                buckets, _ID_COLUMNS[name]
            )
            writer.saveAsTable(temp_table, "parquet", "overwrite", path=path)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            df.write.parquet(path, mode="overwrite")
        return read_table(self.spark, dataset_path, name)

    def _stored_buckets(self) -> int:
        """Return the persisted bucket count, or 0 if unbucketed. Using any other count would make joins lose rows."""
        markers = [
            name
            for name in files.list_names(self.spark, self.path("tables"))
            if _LAYOUT_MARKER in name
        ]
        if not markers:
            files.touch(
                self.spark, self.path("tables", f"{_LAYOUT_MARKER}{self.buckets or 0}")
            )
            return self.buckets or 0
        stored_buckets = int(markers[0].removeprefix(_LAYOUT_MARKER))
        if self.buckets not in (None, stored_buckets):
            raise ValueError(
                f"the tables in {self.folder} have {stored_buckets} buckets, not {self.buckets}"
            )
        return stored_buckets


def _count_replacements(spark: SparkSession, folder: str) -> int:
    markers = [
        name
        for name in files.list_names(spark, folder)
        if name.startswith(_REPLACED_MARKER)
    ]
    return max(
        (int(name.removeprefix(_REPLACED_MARKER)) for name in markers), default=0
    )


def _get_slot_path(folder: str, version: int) -> str:
    return files.join_path(folder, "odd" if version % 2 else "even")


def _to_sql_literal(text: str) -> str:
    escaped = re.sub(r"['\\]", r"\\\g<0>", text)
    return f"'{escaped}'"
