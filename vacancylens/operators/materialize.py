"""Helpers for safely checkpointing, caching, broadcasting and collecting DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from vacancylens.session import default_settings
from vacancylens.sources.files import get_shared_folder

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Fixed size of each field in a row, even if null. Strings and nested values also need space for their content.
_SLOT_BYTES = 8


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    # By default a cached result keeps every shuffle partition, however few rows it has.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a lookup table and broadcast it if its estimated size is at most ``max_bytes``.

    Intended for joins against a large, possibly skewed table. Broadcasting avoids shuffling the large side. Otherwise
    both sides reach the join as plain shuffles, which lets adaptive query execution split skewed partitions.
    """
    checkpointed_df = checkpoint(rows)
    size_bytes = (
        checkpointed_df.agg(
            F.sum(_size(F.struct("*"), checkpointed_df.schema))
        ).first()[0]
        or 0
    )
    return F.broadcast(checkpointed_df) if size_bytes <= max_bytes else checkpointed_df


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, such as a model's features. Raise ``ValueError`` if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return collected


def local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions. Larger scans are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def _size(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes, using only its data type and content lengths."""
    if isinstance(data_type, StructType):
        content_bytes = sum(
            (_size(value[field.name], field.dataType) for field in data_type), F.lit(0)
        )
    elif isinstance(data_type, MapType):
        content_bytes = _size(F.map_keys(value), ArrayType(data_type.keyType))
        content_bytes += _size(F.map_values(value), ArrayType(data_type.valueType))
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc + _size(element, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(content_bytes, F.lit(0)) + _SLOT_BYTES
