"""Exact medians and ranks, computed without loading all of a group's values into one task.

Spark's built-in ``median`` holds all distinct values of a group in one task's memory, and the data is skewed: one
country has half of all postings. This module counts the values first, then sums the counts into narrow histogram
buckets (the ``band`` column). A group has at most a few thousand buckets, so a window over them finds the bucket
containing the median, and only the distinct values in that bucket are sorted.

Unlike medians, counts can be added and subtracted. The ``pooled`` functions use this for overlapping groups, such as
sliding windows or "all postings except those with this skill", without duplicating rows for each group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylens.functions.numbers import finite_or_null, midpoint, integer_divide
from vacancylens.operators.joins import join_null_safe

# Bucket width is 1/128 of the value: about 400 euros at a salary of 50,000, or 40,000 distinct amounts in cents.
_BUCKETS_PER_LOG_UNIT = 128
_NULL_BUCKET = 2**31 - 1


def value_counts(
    df: DataFrame, keys: Sequence[Column | str], value: Column | str
) -> DataFrame:
    """Return value frequencies per group as ``(keys, value, n)``. Null and non-finite values are counted as null."""
    return df.groupBy(*keys, finite_or_null(value).alias("value")).agg(
        F.count("*").alias("n")
    )


def medians(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Return ``(keys, n_rows, n_values, median)`` for each group.

    The median ignores missing values and is null if all values are missing.
    """
    counts = _with_bucket(value_counts(df, keys, value))
    buckets = _select_median_buckets(_sum_counts(counts, [*keys, "band"]), keys)
    return _compute_median(
        _rank_values(join_null_safe(counts, buckets, [*keys, "band"]), keys), keys
    )


def pooled_medians(
    counts: DataFrame, memberships: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``medians`` for overlapping groups built from shared subgroups (cells).

    ``counts`` is ``value_counts`` grouped by a single ``cell`` column. ``memberships`` has a ``(cell, keys, sign)`` row
    for each cell of each group: sign 1 adds the cell's counts to the group and -1 subtracts them. Groups with no
    remaining rows are omitted. Both inputs are read twice, so checkpoint them if they are expensive to compute.
    """
    return _compute_median(pooled_middle_values(counts, memberships, keys), keys)


def pooled_middle_values(
    counts: DataFrame, memberships: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``(keys, n_rows, n_values, value, n, n_up_to)`` for the values in each pooled group's median buckets.

    ``n_up_to`` is the cumulative count, which is the value's highest rank.
    """
    return _pooled_values(
        counts, memberships, keys, lambda buckets: _select_median_buckets(buckets, keys)
    )


def pooled_values_at(
    counts: DataFrame, memberships: DataFrame, keys: Sequence[str], ranks: DataFrame
) -> DataFrame:
    """For each ``(keys, rank)`` row, add the exact ``value`` at that 1-based rank in the pooled group.

    The cost grows with the range between a group's lowest and highest requested rank, so keep that range narrow.
    """
    bounds = ranks.groupBy(*keys).agg(
        F.min("rank").alias("lowest"), F.max("rank").alias("highest")
    )

    def clip_to_rank_bounds(df: DataFrame, last_rank: Column) -> DataFrame:
        first = F.greatest(last_rank - F.col("n") + 1, "lowest")
        last = F.least(last_rank, "highest")
        return (
            join_null_safe(df, bounds, keys)
            .filter(first <= last)
            .withColumns({"lowest": first, "highest": last})
        )

    def select_buckets(buckets: DataFrame) -> DataFrame:
        selected_buckets = clip_to_rank_bounds(
            _with_bucket_offsets(buckets, keys), F.col("n_before_band") + F.col("n")
        )
        return selected_buckets.drop("n", "lowest", "highest")

    values = clip_to_rank_bounds(
        _pooled_values(counts, memberships, keys, select_buckets), F.col("n_up_to")
    )
    values_by_rank = values.select(
        *keys, F.explode(F.sequence("lowest", "highest")).alias("rank"), "value"
    )
    return join_null_safe(ranks, values_by_rank, [*keys, "rank"])


def value_ranks(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Return ``(keys, value, n, n_up_to, n_values)`` per distinct value. ``n_up_to`` counts values at or below it."""
    counts = running_counts(
        value_counts(df.filter(finite_or_null(value).isNotNull()), keys, value),
        keys,
        ["n"],
    )
    return counts.withColumnRenamed("n_in_all", "n_values")


def running_counts(
    counts: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """For each count column, add its per-group running sum by ``value`` (``NAME_up_to``) and total (``NAME_in_all``)."""
    bucketed_df = _with_bucket(counts)
    bucket_keys = [*keys, "band"]
    group_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("value")
    bucket_exprs, running_exprs = [], []
    for name in count_columns:
        bucket_exprs += [
            (F.sum(name).over(group_window.orderBy("band")) - F.col(name)).alias(
                f"{name}_before_band"
            )
        ]
        bucket_exprs += [F.sum(name).over(group_window).alias(f"{name}_in_all")]
        running_exprs += [
            (F.col(f"{name}_before_band") + F.sum(name).over(bucket_window)).alias(
                f"{name}_up_to"
            ),
            f"{name}_in_all",
        ]
    buckets = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .select(*bucket_keys, *bucket_exprs)
    )
    return join_null_safe(bucketed_df, buckets, bucket_keys).select(
        *counts.columns, *running_exprs
    )


def middle_ranks() -> tuple[Column, Column]:
    """Return the two 1-based ranks whose values are averaged for the median. They are equal if ``n_values`` is odd."""
    n_values = F.col("n_values")
    return integer_divide(n_values + 1, 2), integer_divide(n_values, 2) + 1


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate over ranked values that selects the value at ``rank``, or null if it is out of range."""
    return F.min(
        F.when(
            rank.between(F.col("n_up_to") - F.col("n") + 1, F.col("n_up_to")),
            F.col("value"),
        )
    )


def _with_bucket(counts: DataFrame) -> DataFrame:
    bucket = (F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT).cast(
        "int"
    )
    return counts.withColumn("band", F.coalesce(bucket, F.lit(_NULL_BUCKET)))


def _sum_counts(
    counts: DataFrame, keys: Sequence[str], count_column: Column | str = "n"
) -> DataFrame:
    return (
        counts.groupBy(*keys).agg(F.sum(count_column).alias("n")).filter(F.col("n") > 0)
    )


def _with_bucket_offsets(bucket_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.when(F.col("band") == _NULL_BUCKET, 0).otherwise(F.col("n"))
    return bucket_counts.withColumns(
        {
            "n_rows": F.sum("n").over(group_window),
            "n_values": F.sum(non_null_count).over(group_window),
            "n_before_band": F.sum("n").over(running_window) - F.col("n"),
        }
    )


def _select_median_buckets(bucket_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the buckets containing the median ranks. A group with only missing values keeps its null bucket."""
    lower, upper = middle_ranks()
    contains_median = (F.col("n_before_band") < upper) & (
        F.col("n_before_band") + F.col("n") >= lower
    )
    return _with_bucket_offsets(bucket_counts, keys).filter(contains_median).drop("n")


def _pooled_values(
    counts: DataFrame,
    memberships: DataFrame,
    keys: Sequence[str],
    select_buckets: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rank each pooled group's values in the consecutive buckets that ``select_buckets`` picks from its histogram."""
    counts = _with_bucket(counts)
    signed_count = F.col("n") * F.col("sign")
    cell_buckets = _sum_counts(counts, ["cell", "band"])
    buckets = select_buckets(
        _sum_counts(
            cell_buckets.join(memberships, "cell"), [*keys, "band"], signed_count
        )
    )
    candidates = counts.join(
        join_null_safe(memberships, buckets, keys), ["cell", "band"]
    )
    return _rank_values(
        _sum_counts(candidates, [*buckets.columns, "value"], signed_count), keys
    )


def _rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("value")
    cumulative_count = F.min("n_before_band").over(running_window) + F.sum("n").over(
        running_window
    )
    return counts.select(
        *keys, "n_rows", "n_values", "value", "n", cumulative_count.alias("n_up_to")
    )


def _compute_median(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    median = midpoint(*map(value_at_rank, middle_ranks()))
    return ranked_df.groupBy(*keys, "n_rows", "n_values").agg(median.alias("median"))
