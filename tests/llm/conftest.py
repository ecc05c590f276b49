"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def large_batches(spark, monkeypatch):
    """Return an accumulator counting the batches over 3 MiB that ``mapInArrow`` passes to Python workers."""
    dataframe_cls = type(spark.range(0))
    large_batch_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def count_large_batches(batches):
        for batch in batches:
            large_batch_count.add(int(batch.nbytes > 3 * 2**20))
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(count_large_batches(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return large_batch_count
