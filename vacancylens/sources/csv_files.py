"""Read and write CSV in the dialect that databases and BI tools expect, preserving values on a round trip.

Files are UTF-8 with a header. Quotes are escaped by doubling, backslashes are literal, leading and trailing whitespace
is preserved, null is an empty field, and booleans are t and f.
"""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.functions.numbers import finite_or_null
from vacancylens.functions.text import empty_to_null
from vacancylens.schemas import to_ddl
from vacancylens.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, max_rows_per_file: int = 1_000_000) -> None:
    """Overwrite the folder with CSV files. Rows per file are capped because multiline CSV is not splittable."""
    sanitized = df.select(
        *[_sanitize_column(name, dtype).alias(name) for name, dtype in df.dtypes]
    )
    sanitized.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_rows_per_file).csv(
        str(folder), mode="overwrite"
    )


def write_report_csv(report: DataFrame, folder: str, file_name: str) -> None:
    """Write a small report to a single CSV file sorted by ``sort_pos``, overwriting the folder."""
    write_csv(
        report.repartition(1).sortWithinPartitions("sort_pos").drop("sort_pos"),
        folder,
        max_rows_per_file=0,
    )
    (part_file,) = (
        name
        for name in files.list_names(report.sparkSession, folder)
        if name.endswith(".csv")
    )
    files.rename(
        report.sparkSession,
        files.join_path(folder, part_file),
        files.join_path(folder, file_name),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    nullable_text: Collection[str] = (),
    exact_text: Collection[str] = (),
) -> DataFrame:
    """Read CSV files with the given schema, failing on a header mismatch or a malformed record.

    Many tools write empty strings and nulls identically, so both are read as null in ``nullable_text`` columns and as
    '' in other string columns. Only ``exact_text`` columns distinguish them: an unquoted empty field is null and a
    quoted one is ''.
    """
    schema = {
        name: "string" if dtype == "boolean" else dtype
        for name, dtype in columns.items()
    }
    reader = spark.read.schema(to_ddl(schema)).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # Spark reads quoted empty strings as null by default, so set nullValue to a sentinel that won't occur in the data.
    raw_df = reader.csv(str(path), nullValue=uuid.uuid4().hex)
    typed_df = raw_df.select(
        *[
            (empty_to_null(name) if name in nullable_text else F.col(name))
            .cast(dtype)
            .alias(name)
            for name, dtype in columns.items()
        ]
    )
    return typed_df.fillna(
        "", [name for name in columns if name not in (*nullable_text, *exact_text)]
    )


def read_report_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a single-file report, adding the 1-based row number as ``sort_pos``."""
    return read_csv(spark, path, columns).withColumn(
        "sort_pos", (F.monotonically_increasing_id() + 1).cast("int")
    )


def _sanitize_column(name: str, dtype: str) -> Column:
    if dtype == "boolean":
        return F.when(F.col(name), "t").when(~F.col(name), "f")
    return finite_or_null(name) if dtype == "double" else F.col(name)
