"""Helpers for join patterns that the DataFrame API has no shorthand for."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality. Supports inner, left and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery that is evaluated once."""
    totals_struct = totals.select(F.struct("*")).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")
