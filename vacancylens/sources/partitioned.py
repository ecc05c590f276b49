"""Parquet tables partitioned by a string column to enable partition pruning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.operators.materialize import checkpoint
from vacancylens.schemas import to_ddl
from vacancylens.sources.files import join_path

_SAFE_VALUE_PATTERN = r"^[a-z0-9]+( [a-z0-9]+)*\z"


class PartitionedTable:
    """A table partitioned by ``partition_column``.

    Partition paths cannot distinguish '' from null, and are case-insensitive on some file systems.
    Values other than plain lowercase words are therefore hex-encoded with a '~' prefix, and decoded on read.
    Values must fit in a folder name, which limits them to about 100 bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_column: str,
    ):
        self.spark = spark
        self.path = str(path)
        self.columns = columns
        self.column = partition_column

    def read(self) -> DataFrame:
        """Read the table. Filters on the partition column benefit from partition pruning."""
        encoded_df = self.spark.read.schema(to_ddl(self.columns)).parquet(self.path)
        return encoded_df.withColumn(
            self.column, _decode_partition_value(F.col(self.column))
        ).select(*self.columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "static")

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite the partition for ``value`` with the matching rows of ``df``. Other partitions are unchanged."""
        partition_df = checkpoint(df.filter(F.col(self.column) == value))
        if partition_df.isEmpty():
            # A dynamic partition overwrite with an empty DataFrame would leave the existing rows in place.
            encoded_value = (
                self.spark.range(1)
                .select(_encode_partition_value(F.lit(value)))
                .first()[0]
            )
            partition_df.drop(self.column).write.parquet(
                join_path(self.path, f"{self.column}={encoded_value}"), "overwrite"
            )
        else:
            self._write(partition_df, "dynamic")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        encoded_df = df.select(*self.columns).withColumn(
            self.column, _encode_partition_value(F.col(self.column))
        )
        writer = encoded_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, mode="overwrite", partitionBy=self.column)


def _encode_partition_value(value: Column) -> Column:
    return F.when(value.rlike(_SAFE_VALUE_PATTERN), value).otherwise(
        F.concat(F.lit("~"), F.hex(value))
    )


def _decode_partition_value(encoded: Column) -> Column:
    return F.when(
        encoded.startswith("~"), F.unhex(F.substr(encoded, F.lit(2))).cast("string")
    ).otherwise(encoded)
