"""Helpers for applying vectorised Python functions to a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacancylens.llm.arrays import slices_by_weight, run_offsets
from vacancylens.llm.words import Texts

# Intermediate arrays use tens of bytes of memory per byte of text.
BATCH_BYTES = 2 << 20

# By default Spark sends batches of up to 64 MB. The JVM and the Python worker then retain off-heap buffers of that size.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield ``(batch, texts)`` slices with about ``batch_bytes`` of text each. An oversized text gets its own slice."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), batch_bytes
        ):
            yield batch[row_slice], Texts.of(batch["text"][row_slice])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key is split across batches. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = run_offsets(batch[key].to_numpy())[:-1]
        split_points = group_starts[run_offsets(group_starts // min_rows)[:-1]].tolist()
        yield from (batch[start:stop] for start, stop in pairwise(split_points))
        pending = [batch[start:] for start in split_points[-1:]]
    yield from pending


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to Arrow-convertible values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def to_arrow_array(values, data_type):
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(
                [
                    to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema.toNullable())


def map_texts(
    docs: DataFrame,
    init_task: Callable[[], Callable[[Texts], Columns]],
    schema_ddl: str,
    carry: Sequence[str | Column] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each document's ``carry`` columns, followed by the ``schema_ddl`` columns computed from its text.

    ``init_task`` is called once per task and returns the function to apply to each batch. A computed column replaces a
    ``carry`` column of the same name. To pass the text through, include it in ``carry`` under an alias.
    """
    computed_schema = StructType.fromDDL(schema_ddl)
    df = docs.select(*carry, text_bytes()).drop(
        *(set(computed_schema.names) - {"text"})
    )
    carry_schema = df.schema[:-1]

    def process_partition(batches):
        func = init_task()
        for batch, texts in text_batches(batches, batch_bytes):
            yield {**{name: batch[name] for name in carry_schema.names}, **func(texts)}

    return map_batches(
        df, process_partition, StructType([*carry_schema, *computed_schema])
    )
