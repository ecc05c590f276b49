"""A merge-on-read Parquet table that supports upserts and deletes by key, and stays readable if a merge fails."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators.joins import join_null_safe
from vacancylens.operators.materialize import local_table
from vacancylens.operators.ordering import top_per_group
from vacancylens.schemas import to_ddl
from vacancylens.sources import files

_COMMIT_MARKER = "_COMMITTED"


class _Version(NamedTuple):
    number: int
    is_snapshot: bool
    path: str


class VersionedTable:
    """A table stored as numbered version folders, each holding a full snapshot or the changes from one merge.

    A version is visible only once its commit marker exists, and is immutable from then on. A merge therefore writes
    only its own rows, reads no existing data, and cannot disrupt readers. Read cost grows with every merge until
    ``compact`` is run. Versions older than the last two snapshots are no longer read and may be expired.

    Supports a single writer and one concurrent compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str],
    ):
        self.spark = spark
        self.path = str(path)
        self.columns = columns
        self.key = list(key)

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 for a new table."""
        return next((version.number + 1 for version in self._live_versions()), 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or time travel to its state just before version ``before``."""
        return self.read_with_versions(before).select(*self.columns)

    def read_with_versions(self, before: int | None = None) -> DataFrame:
        """Like ``read``, but include a ``written_by`` column with the version that last wrote each row."""
        versions = list(self._live_versions(before))
        snapshot = self._scan(versions[-1:]).drop("deleted")
        if len(versions) <= 1:
            return snapshot
        changes = self._scan(versions[:-1])
        latest_changes = (
            top_per_group(changes, self.key, 1, F.desc("written_by"))
            if len(versions) > 2
            else changes
        )
        unchanged = join_null_safe(
            snapshot, latest_changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.union(
            latest_changes.filter(~F.col("deleted")).select(*snapshot.columns)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit a snapshot that replaces all rows."""
        version = self._claim(version)
        self._commit(
            self._stamp(df.select(*self.columns), version), version, "snapshot"
        )

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Commit upserts and deletes by key. Each key must appear at most once across both inputs."""
        if not self.next_version():
            self.replace(upserts, version)
            return
        version = self._claim(version)
        changes = upserts.select(*self.columns, F.lit(False).alias("deleted"))
        if deletes is not None:
            tombstones = deletes.select(*self.key, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(self._stamp(changes, version), version, "changes")

    def compact(self) -> None:
        """Write the latest version as a snapshot. It reuses the version number, so merges can run concurrently."""
        latest = next(self._live_versions(), None)
        if latest and not latest.is_snapshot:
            self._commit(
                self.read_with_versions(before=latest.number + 1),
                latest.number,
                "snapshot",
            )

    @staticmethod
    def _stamp(df: DataFrame, version: int) -> DataFrame:
        return df.withColumn("written_by", F.lit(version).cast("bigint"))

    def _claim(self, version: int | None) -> int:
        next_version = self.next_version()
        if version is not None and version < next_version:
            raise ValueError(
                f"version {version} of {self.path} is not after the last committed one"
            )
        return next_version if version is None else version

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        folder = files.join_path(self.path, f"{version:010d}-{kind}")
        df.write.parquet(folder, mode="overwrite")
        files.touch(self.spark, files.join_path(folder, _COMMIT_MARKER))

    def _live_versions(self, before: int | None = None) -> Iterator[_Version]:
        """Yield committed versions in descending order, ending with the latest snapshot."""
        for name in reversed(files.list_names(self.spark, self.path)):
            match = re.fullmatch(r"(\d+)-(snapshot|changes)", name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if files.exists(
                self.spark, files.join_path(self.path, name, _COMMIT_MARKER)
            ):
                yield _Version(
                    int(match[1]),
                    match[2] == "snapshot",
                    files.join_path(self.path, name),
                )
                if match[2] == "snapshot":
                    return

    def _scan(self, versions: list[_Version]) -> DataFrame:
        schema = to_ddl({**self.columns, "written_by": "bigint", "deleted": "boolean"})
        if not versions:
            return local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[version.path for version in versions]
        )
