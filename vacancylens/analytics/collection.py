"""Track collection progress: expected, landed and pending pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylens.functions.numbers import total
from vacancylens.functions.text import slug, unslug
from vacancylens.operators.pages import (
    CORRUPT,
    OK,
    PAGE_NAME_FORMAT,
    is_ok,
    parse_pages,
)
from vacancylens.settings import COUNTRIES, MAX_PAGES, PAGE_SIZE

SEARCH_KEY = ["country", "search_query"]


def planned_searches(
    search_phrases: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return ``(country, slug, phrase_id, phrase)`` per country and slug, keeping the phrase with the lowest id."""
    slugified = search_phrases.withColumn("slug", slug("phrase")).filter(
        F.col("slug") != ""
    )
    deduplicated = slugified.groupBy("slug").agg(
        F.min(F.struct("phrase_id", "phrase")).alias("first")
    )
    return deduplicated.select(
        F.explode(F.lit(list(countries))).alias("country"), "slug", "first.*"
    )


def page_manifest(
    search_phrases: DataFrame,
    countries: Sequence[str] = COUNTRIES,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """List every page a complete collection could contain, up to ``max_pages`` per search."""
    page = F.explode(F.sequence(F.lit(1), F.lit(max_pages)))
    return (
        planned_searches(search_phrases, countries)
        .withColumn("page", page)
        .select(
            F.format_string(PAGE_NAME_FORMAT, "country", "slug", "page").alias(
                "file_name"
            ),
            "country",
            unslug("slug").alias("search_query"),
            "page",
            "phrase_id",
        )
    )


def page_audit(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each search's landed page and result counts, API-estimated total and first page that is not full."""
    return (
        pages.filter(F.col("status").isin(OK, CORRUPT))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.count_if(is_ok()).alias("n_pages"),
            F.count_if(~is_ok()).alias("n_corrupt"),
            total("n_results").alias("n_results"),
            F.max("source_total").alias("source_total"),
            F.min(F.when(F.col("n_results") < page_size, F.col("page"))).alias(
                "first_short_page"
            ),
        )
    )


def pending_pages(
    manifest: DataFrame, files: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return manifest pages that have not landed, excluding those past the end of their search's results."""
    last_pages = page_audit(parse_pages(files), page_size).select(
        *SEARCH_KEY, "first_short_page"
    )
    missing = manifest.join(files.select("file_name"), "file_name", "left_anti").join(
        last_pages, SEARCH_KEY, "left"
    )
    is_in_range = F.col("first_short_page").isNull() | (
        F.col("page") <= F.col("first_short_page")
    )
    return missing.filter(is_in_range).select("file_name", *SEARCH_KEY, "page")
