"""Page ingestion: paginate through each search and write each API response to the landing folder."""

import json
import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vacancylens.analytics.collection import planned_searches
from vacancylens.functions.numbers import total
from vacancylens.operators.pages import PAGE_NAME_FORMAT, is_ok, parse_pages
from vacancylens.schemas import to_ddl
from vacancylens.settings import COUNTRIES, MAX_PAGES, PAGE_SIZE
from vacancylens.sources import files
from vacancylens.sources.api import PageRequest, PageSource
from vacancylens.sources.landing import scan_raw_pages
from vacancylens.sources.page_store import PageStore

logger = logging.getLogger(__name__)


class CollectionRun(NamedTuple):
    """Page counts by outcome for one run. Each search has at most one failed or postponed page."""

    landed: int
    skipped: int
    failed: int
    postponed: int


def collect_pages(
    search_phrases: DataFrame,
    source: PageSource,
    folder: str,
    countries: Sequence[str] = COUNTRIES,
    max_pages: int = MAX_PAGES,
    page_size: int = PAGE_SIZE,
    calls_per_search: int | None = None,
    tasks: int | None = None,
) -> CollectionRun:
    """Fetch the missing pages for each phrase and country into the landing folder.

    Searches are distributed across ``tasks`` partitions. Each search fetches pages in order and stops at a partial page
    or a failed request. Existing pages are never refetched or overwritten, so the folder is the only state. Rerun to
    resume after an interruption, an executor loss or reaching the ``calls_per_search`` limit.
    """
    spark = search_phrases.sparkSession
    files.make_folder(spark, folder)
    store = PageStore(files.qualify_path(spark, folder))
    paginator = _Paginator(source, store, max_pages, page_size, calls_per_search)
    searches = planned_searches(search_phrases, countries)
    partitioned = searches.repartition(
        tasks or spark.sparkContext.defaultParallelism, "country", "slug"
    )
    outcomes = partitioned.mapInArrow(
        paginator.count_outcomes, to_ddl(dict.fromkeys(CollectionRun._fields, "bigint"))
    )
    run_stats = CollectionRun(*outcomes.agg(*map(total, CollectionRun._fields)).first())
    logger.info(
        "pages landed: %d, skipped as already landed: %d, failed: %d, postponed: %d",
        *run_stats,
    )
    return run_stats


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid pages in the landing folder, with each page's result count and the API's estimated total."""
    pages = parse_pages(scan_raw_pages(spark, folder)).filter(is_ok())
    return pages.select(
        "file_name", "country", "search_query", "page", "n_results", "source_total"
    )


@dataclass(frozen=True)
class _Paginator:
    source: PageSource
    store: PageStore
    max_pages: int
    page_size: int
    calls_per_search: int | None

    def count_outcomes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for search in batch.to_pylist():
                counts.update(
                    self._walk(search["country"], search["slug"], search["phrase"])
                )
            yield pa.RecordBatch.from_pylist(
                [{outcome: counts[outcome] for outcome in CollectionRun._fields}]
            )

    def _walk(self, country: str, slug: str, phrase: str) -> Iterator[str]:
        """Paginate through one search, yielding the outcome of each page."""
        n_calls = 0
        for page in range(1, self.max_pages + 1):
            file_name = PAGE_NAME_FORMAT % (country, slug, page)
            if (body := self.store.read(file_name)) is not None:
                n_results = _count_results(body)
                yield "skipped"
            elif n_calls == self.calls_per_search:
                yield "postponed"
                return
            else:
                n_calls += 1
                body = self.source(
                    PageRequest(country, phrase, page, self.page_size, file_name)
                )
                if (n_results := _count_results(body or b"")) is None:
                    yield "failed"
                    return
                self.store.write(file_name, body)
                yield "landed"
            if n_results is not None and n_results < self.page_size:
                return


def _count_results(body: bytes) -> int | None:
    """Return the number of results on a page, or None if the body is not a single, strictly valid JSON object."""
    try:
        page = json.loads(body.decode("utf-8"), parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(page, dict):
        return None
    return len(page["results"]) if isinstance(page.get("results"), list) else 0


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
