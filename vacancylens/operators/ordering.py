"""Row numbering and running aggregates, from small reports to groups too large for one task.

A window function processes each group in a single task, which is a bottleneck for skewed (*hot*) keys. Rows with those
keys are first range-partitioned by the sort order into *slices* of roughly equal size. Windows then run within each
slice, and a summary of one row per slice propagates their results across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vacancylens.operators.materialize import checkpoint


def with_sort_position(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report and add a 1-based ``sort_pos``. Intended for small reports, e.g. one row per country or skill."""
    return report.withColumn(
        "sort_pos", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy("sort_pos")


def top_rows(report: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with their ``sort_pos``. Each task emits only its local top ``k``."""
    return with_sort_position(report.orderBy(*order_by).limit(k), *order_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered in ``place``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_sort_position_distributed(
    report: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Add ``sort_pos`` like ``with_sort_position``, for a report of any size. ``order_by`` must have no ties."""
    sorted_df = report.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    df = checkpoint(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    slice_stats = df.groupBy("slice").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    offset = F.sum("size").over(Window.orderBy("slice")) - F.col("last_serial")
    joined_df = df.join(
        F.broadcast(slice_stats.select("slice", offset.alias("shift"))), "slice"
    )
    return joined_df.select(
        *report.columns,
        (F.col("serial") + F.col("shift")).cast("int").alias("sort_pos")
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null keys whose row count exceeds half the average shuffle partition size.

    This threshold limits the result to fewer than twice the number of partitions, regardless of data size.
    """
    threshold = df.agg(F.count("*") / (2 * _get_shuffle_partitions(df))).scalar()
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    return [row[key] for row in counts.filter(F.col("count") > threshold).collect()]


def assign_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``slice``.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent for all downstream steps.
    """
    partitioned_df = df.repartitionByRange(_get_shuffle_partitions(df), *order_by)
    return checkpoint(partitioned_df.withColumn("slice", F.spark_partition_id()))


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice id for a per-slice window. Otherwise Spark might hash or coalesce slices together."""
    return sliced_df.repartitionById(_get_shuffle_partitions(sliced_df), "slice")


def number_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_columns: Sequence[str],
    hot_keys: Sequence,
) -> DataFrame:
    """Add ``run_no``, which starts at 1 for each non-null key and increments whenever ``value_columns`` change.

    ``order_by`` must have no ties within a key, and comparisons are null-safe. ``hot_keys`` are processed in slices to
    reduce skew, which doesn't change the result.
    """
    state_df = df.withColumn("state", F.struct(*value_columns))
    key_window = Window.partitionBy(key).orderBy(*order_by)
    non_hot_df = _count_changes(
        state_df.filter(~F.col(key).isin(*hot_keys)),
        key_window,
        F.lag("state").over(key_window),
    )
    numbered_df = non_hot_df.select(*df.columns, F.col("runs").alias("run_no"))
    if not hot_keys:
        return numbered_df
    return numbered_df.union(
        _number_runs_in_slices(
            state_df.filter(F.col(key).isin(*hot_keys)), key, order_by
        ).drop("state")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_changes(
    df: DataFrame, window: WindowSpec, previous_state: Column
) -> DataFrame:
    """Add ``runs``, the running count of rows whose ``state`` differs from ``previous_state``."""
    flagged_df = df.withColumn("changed", ~F.col("state").eqNullSafe(previous_state))
    return flagged_df.withColumn("runs", F.count_if("changed").over(window))


def _number_runs_in_slices(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    slice_window = Window.partitionBy("slice", key).orderBy(*order_by)
    sliced_df = _propagate_across_slices(
        assign_range_slices(df, key, *order_by), key, order_by, F.col("state")
    )
    previous_state = F.coalesce(F.lag("state").over(slice_window), "carried")
    counted_df = _count_changes(
        repartition_by_slice(sliced_df), slice_window, previous_state
    ).drop("carried")

    cumulative_runs = F.sum("runs").over(Window.partitionBy(key).orderBy("slice"))
    run_no = F.col("runs") + F.coalesce("carried", F.lit(0))
    return _propagate_across_slices(counted_df, key, order_by, cumulative_runs).select(
        *df.columns, run_no.alias("run_no")
    )


def _propagate_across_slices(
    sliced_df: DataFrame, key: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Evaluate ``value`` on each slice's last row and add it as ``carried`` to that key's rows in the next slice.

    The broadcast table has one row per shuffle partition, regardless of data size.
    """
    last_row = F.max_by(F.struct(*sliced_df.columns), F.struct(key, *order_by))
    last_rows = sliced_df.groupBy("slice").agg(last_row.alias("last")).select("last.*")
    boundary_values = last_rows.withColumn("carried", value).select(
        F.lead("slice").over(Window.orderBy("slice")).alias("slice"), key, "carried"
    )
    return sliced_df.join(F.broadcast(boundary_values), ["slice", key], "left")
