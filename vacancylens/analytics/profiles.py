"""Table profiling for reconciling a copy with its source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.numbers import total
from vacancylens.operators.materialize import local_table

_DIGEST_BYTES = 32


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's ordinal position and exact row, null and distinct counts, using a single scan."""
    distinct_keys = F.array(*[_distinct_key(name, dtype) for name, dtype in df.dtypes])
    unpivoted = df.select(F.posexplode(distinct_keys).alias("place", "value"))
    value_counts = unpivoted.groupBy(
        (F.col("place") + 1).alias("ordinal"), "value"
    ).count()
    stats = value_counts.groupBy("ordinal").agg(
        F.sum("count").alias("n_rows"),
        total(F.when(F.col("value").isNull(), F.col("count"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )
    column_metadata = [
        (table_name, name, ordinal) for ordinal, name in enumerate(df.columns, start=1)
    ]
    columns_df = local_table(
        df.sparkSession,
        column_metadata,
        "table_name string, column_name string, ordinal int",
    )
    return (
        columns_df.join(stats, "ordinal", "left")
        .select(*columns_df.columns, *stats.columns[1:])
        .fillna(0)
    )


def partition_profile(
    df: DataFrame, table_name: str, partition_column: str, id_column: str
) -> DataFrame:
    """Count rows and distinct ids for each value of the partition column."""
    counts = df.groupBy(F.col(partition_column).alias("filter_value")).agg(
        F.count("*").alias("n_rows"), F.count_distinct(id_column).alias("n_ids")
    )
    return counts.select(F.lit(table_name).alias("table_name"), "*")


def _distinct_key(name: str, dtype: str) -> Column:
    """Encode a column as a binary key for distinct counting.

    Long values are hashed with SHA-256. Adding zero to doubles normalizes -0.0 to 0.0.
    """
    encoded = (
        (F.col(name) + 0.0 if dtype == "double" else F.col(name))
        .cast("string")
        .cast("binary")
    )
    return F.when(F.length(encoded) < _DIGEST_BYTES, encoded).otherwise(
        F.unhex(F.sha2(encoded, 256))
    )
