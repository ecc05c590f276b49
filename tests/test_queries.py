"""Run each catalog query on sample, dirty, edge-case and empty tables, and compare with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.comparison import assert_same_table, run_sql
from vacancylens.queries.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sf0.01", "odd", "awkward", "empty"])
def dataset(request, spark, data_root, tmp_path_factory):
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("the sample datasets include no copy with nulls and repeated rows")
    if request.param in ("sf0.01", "odd"):
        return str(data_root / request.param)
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_dataset(spark, tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def results(request, spark, dataset):
    """Yield a future per selected query. Queries run concurrently because a small query uses only one core."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query=query: query.run(spark, dataset).toArrow())
        for name, query in QUERIES.items()
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(name, dataset, results):
    result = results[name].result()
    assert result.num_columns > 0
    if QUERIES[name].sql:
        assert_same_table(result, run_sql(QUERIES[name].sql, dataset))
