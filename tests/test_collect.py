"""Tests for page collection, resumed runs and the API client. The malformed pages and API key are synthetic."""

import io
import urllib.error
from unittest import mock

import pytest
from pyspark import TaskContext

from tests.builders import build_page_body, table, values, write_pages
from vacancylens.plans.collect import CollectionRun, collect_pages, read_landed_pages
from vacancylens.schemas import SEARCH_PHRASES
from vacancylens.sources.api import HttpSource, MirrorSource, PageRequest
from vacancylens.sources.files import qualify_path
from vacancylens.sources.landing import scan_raw_pages
from vacancylens.sources.page_store import PageStore

FULL = build_page_body([{"title": "é"}] * 2, count=9)
SHORT = build_page_body([{}])
REACHABLE = {
    "it_data_analyst_p1.json": FULL,
    "it_data_analyst_p2.json": FULL,
    "it_data_analyst_p3.json": FULL,
    "fr_data_analyst_p1.json": SHORT,
    "de_data_analyst_p1.json": FULL,
    "es_data_analyst_p1.json": '{"results": 7}',
}
UNREACHABLE = {
    "it_data_analyst_p4.json": FULL,
    "fr_data_analyst_p2.json": FULL,
    "de_data_analyst_p2.json": FULL + "junk",
    "de_data_analyst_p3.json": FULL,
    "nl_data_analyst_p1.json": '{"count": NaN}',
    "gb_data_analyst_p2.json": FULL,
}
REQUEST = PageRequest("it", "R&D analyst", 2, 50, "it_r_d_analyst_p2.json")


@pytest.fixture
def collect(spark, tmp_path):
    equivalent_phrases = [
        {"phrase_id": 1, "phrase": "Data Analyst"},
        {"phrase_id": 2, "phrase": "data analyst!"},
    ]
    phrases_df = table(spark, SEARCH_PHRASES, equivalent_phrases)

    def run_collection(mirror_name, bodies, **limits):
        source = MirrorSource(
            PageStore(qualify_path(spark, write_pages(tmp_path / mirror_name, bodies)))
        )
        return collect_pages(
            phrases_df, source, tmp_path / "landing", max_pages=3, page_size=2, **limits
        )

    return run_collection


def landed(tmp_path):
    paths = [path for path in (tmp_path / "landing").rglob("*") if path.is_file()]
    assert len({path.name for path in paths}) == len(paths)
    return {path.name: path.read_text(encoding="utf-8") for path in paths}


def test_pagination_stops_at_partial_page_failure_or_max_pages(
    spark, collect, tmp_path
):
    assert collect("mirror", REACHABLE | UNREACHABLE) == CollectionRun(
        landed=6, skipped=0, failed=3, postponed=0
    )
    assert landed(tmp_path) == REACHABLE
    first_pages_df = read_landed_pages(spark, tmp_path / "landing").filter("page = 1")
    assert sorted(values(first_pages_df, "country", "n_results", "source_total")) == [
        ("de", 2, 9),
        ("es", 0, None),
        ("fr", 1, None),
        ("it", 2, 9),
    ]


def test_resumed_run_does_not_refetch_landed_pages(collect, tmp_path):
    first_run = collect("mirror", REACHABLE | UNREACHABLE, calls_per_search=1)
    assert first_run == CollectionRun(landed=4, skipped=0, failed=2, postponed=2)
    updated_bodies = REACHABLE | UNREACHABLE | dict.fromkeys(landed(tmp_path), "{}")
    assert collect("later mirror", updated_bodies) == CollectionRun(
        landed=2, skipped=4, failed=3, postponed=0
    )
    assert landed(tmp_path) == REACHABLE


def test_pages_are_sharded_across_subdirectories_and_round_trip(spark, tmp_path):
    store = PageStore(qualify_path(spark, tmp_path))
    bodies = {f"it_a_p{page}.json": f"[{page}]" for page in range(40)}
    for name, body in bodies.items():
        store.write(name, body.encode())
    root_entries = list(store.entries())
    assert len(root_entries) > 30 and all(entry.is_folder for entry in root_entries)
    assert {name: store.read(name).decode() for name in bodies} == bodies
    assert sorted(
        values(scan_raw_pages(spark, tmp_path), "file_name", "body")
    ) == sorted(bodies.items())


def test_run_resumes_from_flat_landing_directory(collect, tmp_path):
    write_pages(tmp_path / "landing", {"it_data_analyst_p1.json": FULL})
    assert collect("mirror", REACHABLE) == CollectionRun(
        landed=5, skipped=1, failed=3, postponed=0
    )
    assert landed(tmp_path) == REACHABLE


def test_task_retry_recovers_from_partial_failure(spark, tmp_path):
    bodies = {name: body.encode() for name, body in REACHABLE.items()}

    def flaky_source(request):
        if request.page == 3 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor was lost")
        return bodies.get(request.file_name)

    phrases_df = table(
        spark, SEARCH_PHRASES, [{"phrase_id": 1, "phrase": "data analyst"}]
    )
    run = collect_pages(
        phrases_df, flaky_source, tmp_path / "landing", max_pages=3, page_size=2
    )
    assert run.skipped >= 2 and run.landed + run.skipped == len(REACHABLE)
    assert landed(tmp_path) == REACHABLE


def fetch_with_mock_responses(*responses):
    """Fetch a page with mocked HTTP responses and return the body, requested URLs and sleep durations in seconds."""
    source = HttpSource(
        "https://jobs.example/{country}/{page}?what={phrase}",
        {"key": "made-up"},
        pause_seconds=1,
    )
    with mock.patch(
        "urllib.request.urlopen", side_effect=responses
    ) as urlopen, mock.patch("time.sleep") as sleep:
        body = source(REQUEST)
    return (
        body,
        [call.args[0] for call in urlopen.call_args_list],
        [call.args[0] for call in sleep.call_args_list],
    )


def make_http_error(code):
    return urllib.error.HTTPError("https://jobs.example", code, "refused", None, None)


def test_rate_limit_and_network_errors_are_retried_with_backoff():
    body, urls, delays = fetch_with_mock_responses(
        make_http_error(429), TimeoutError(), io.BytesIO(b"{}")
    )
    assert (body, delays) == (b"{}", [1, 5, 1, 10, 1])
    assert urls == ["https://jobs.example/it/2?what=R%26D%20analyst&key=made-up"] * 3


@pytest.mark.parametrize(("code", "n_calls"), [(503, 3), (401, 1)])
def test_persistent_http_error_returns_none(code, n_calls):
    body, urls, _ = fetch_with_mock_responses(*[make_http_error(code)] * 5)
    assert (body, len(urls)) == (None, n_calls)


def test_repr_omits_api_key():
    assert "made-up" not in repr(HttpSource("https://jobs.example", {"key": "made-up"}))
