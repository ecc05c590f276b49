"""Transformations from raw posting records to the cleaned jobs table."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylens.functions import fields
from vacancylens.functions.dates import parse_leading_iso_date
from vacancylens.functions.keywords import advert_text, mentions_any
from vacancylens.functions.numbers import finite_or_null
from vacancylens.functions.text import null_to_empty
from vacancylens.functions.vocabulary import JUNIOR_TERMS, REMOTE_TERMS
from vacancylens.schemas import JOBS, RAW_POSTING_KEY
from vacancylens.settings import FIXED_EUR_RATES

_DERIVED_COLUMNS = ("salary_mid", "salary_eur", "is_junior", "is_remote")
FLAT_COLUMNS = tuple(name for name in JOBS if name not in _DERIVED_COLUMNS)


def dedup_sightings(postings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct ``(file_name, pos, columns)`` rows. Redelivered copies are deduplicated before the shuffle."""
    return postings.select(*RAW_POSTING_KEY, *columns).distinct()


def drop_null_ids(postings: DataFrame) -> DataFrame:
    """Drop postings with a null id. An empty string is a valid id."""
    return postings.filter(F.col("id").isNotNull())


def dedup_keep_first(
    postings: DataFrame, columns: Sequence[str] | None = None, **aggregates: Column
) -> DataFrame:
    """Return the first record for each non-null id: id, file_name, pos and ``columns`` (by default all others).

    Records are ordered lexicographically by file name (p10 precedes p2), then by position, regardless of arrival time
    or order. Partial aggregation means a heavily duplicated id, such as a promoted posting, shuffles only one row per
    task. Keyword arguments add aggregates over all records with that id.
    """
    if columns is None:
        columns = [
            name
            for name in postings.columns
            if name != "id" and name not in RAW_POSTING_KEY
        ]
    first = F.min_by(F.struct(*RAW_POSTING_KEY, *columns), F.struct(*RAW_POSTING_KEY))
    extras = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        drop_null_ids(postings)
        .groupBy("id")
        .agg(first.alias("first"), *extras)
        .select("id", "first.*", *aggregates)
    )


def extract_city(postings: DataFrame) -> DataFrame:
    """Add ``city``, the most specific place name in the location struct."""
    return postings.withColumn("city", fields.city())


def parse_predicted_flag(postings: DataFrame) -> DataFrame:
    """Parse the ``salary_is_predicted`` string as a nullable boolean."""
    return postings.withColumn("salary_is_predicted", fields.predicted_flag())


def parse_created_date(postings: DataFrame) -> DataFrame:
    """Parse the ``created`` string as the publication date, or null if it is invalid."""
    return postings.withColumn("created", parse_leading_iso_date("created"))


def drop_non_finite_bounds(postings: DataFrame) -> DataFrame:
    """Replace NaN and infinite salary bounds with null."""
    return postings.withColumns(
        {bound: finite_or_null(bound) for bound in ("salary_min", "salary_max")}
    )


def flatten_postings(postings: DataFrame) -> DataFrame:
    """Flatten each nested posting into file_name, pos and 13 typed columns. No rows are added or removed."""
    flat_df = postings.withColumns(
        {
            "title": null_to_empty("title"),
            "description": null_to_empty("description"),
            "company": F.col("company.display_name"),
            "url": F.col("redirect_url"),
        }
    )
    return (
        flat_df.transform(extract_city)
        .transform(parse_predicted_flag)
        .transform(parse_created_date)
        .transform(drop_non_finite_bounds)
        .select(*RAW_POSTING_KEY, *FLAT_COLUMNS)
    )


def salary_midpoint(postings: DataFrame) -> DataFrame:
    """Add ``salary_mid``, the mean of the non-null salary bounds, in local currency."""
    return postings.withColumn("salary_mid", fields.salary_mid())


def salary_to_eur(
    postings: DataFrame, rates: Mapping[str, float] = FIXED_EUR_RATES
) -> DataFrame:
    """Add ``salary_eur``, the midpoint converted at the country's fixed exchange rate, without rounding."""
    return postings.withColumn(
        "salary_eur", F.col("salary_mid") * fields.fixed_eur_rate(rates=rates)
    )


def flag_junior(
    postings: DataFrame, terms: Collection[str] = JUNIOR_TERMS
) -> DataFrame:
    """Add ``is_junior``: whether the title contains an entry-level keyword."""
    return postings.withColumn("is_junior", mentions_any("title", terms))


def flag_remote(
    postings: DataFrame, terms: Collection[str] = REMOTE_TERMS
) -> DataFrame:
    """Add ``is_remote``: whether the title or description contains a remote-work keyword."""
    return postings.withColumn("is_remote", mentions_any(advert_text(), terms))


def clean_sightings(
    postings: DataFrame,
    rates: Mapping[str, float] = FIXED_EUR_RATES,
    first_only: bool = False,
) -> DataFrame:
    """Clean raw postings and return the jobs table columns, followed by file_name and pos.

    ``first_only`` deduplicates by id, keeping the first record. This requires a shuffle, which runs after flattening
    and before the derived columns are added, to minimise the data shuffled.
    """
    flat_df = flatten_postings(postings)
    return (
        (dedup_keep_first(flat_df) if first_only else flat_df)
        .transform(salary_midpoint)
        .transform(salary_to_eur, rates)
        .transform(flag_junior)
        .transform(flag_remote)
        .select(*JOBS, *RAW_POSTING_KEY)
    )


def clean_jobs(
    postings: DataFrame, rates: Mapping[str, float] = FIXED_EUR_RATES
) -> DataFrame:
    """Build the cleaned jobs table from the first record for each id. Keyword matching runs after the only shuffle."""
    return clean_sightings(postings, rates, first_only=True).select(*JOBS)
