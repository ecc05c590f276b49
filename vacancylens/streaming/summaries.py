"""Accumulate per-id streaming state with Spark's native aggregation, avoiding a Python call for each id."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BYTES_PER_CHUNK = 16 * 2**20


def accumulate_summaries_by_id(
    df: DataFrame,
    aggregate_fn: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Return ``(id, summaries, earlier)`` per id in a micro-batch: all its summaries, and those from previous batches.

    Spark allows no aggregation ahead of the stateful one, so ``aggregate_fn`` pre-aggregates each task's rows, in
    chunks of about 16 MB, into summaries matching ``schema``. An id's state thus grows with the number of chunks it
    appears in, not its row count. Each summary is a struct of all columns except ``id``, followed by ``batch_time``.
    """

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield from aggregate_fn(chunk).to_batches()

    # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    batch_time = F.current_timestamp()
    partials = df.mapInArrow(aggregate_chunks, schema).withColumn(
        "batch_time", batch_time
    )
    by_id = partials.groupBy("id").agg(
        F.collect_list(F.struct(*partials.drop("id").columns)).alias("summaries")
    )
    return by_id.withColumn(
        "earlier",
        F.filter("summaries", lambda summary: summary["batch_time"] != batch_time),
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
