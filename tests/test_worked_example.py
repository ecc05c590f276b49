"""Tests that compare query results on a small synthetic dataset with hand-computed values."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow as pa
import pytest

from tests.awkward_data import write_dataset
from tests.builders import NOON, build_job_rows, build_page_body
from tests.comparison import assert_same_table
from vacancylens.queries.catalog import all_queries

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))
JAN_10 = date(2026, 1, 10)
JAN_31 = date(2026, 1, 31)
FEB_6 = date(2026, 2, 6)
FEB_7 = date(2026, 2, 7)
HOURS = [NOON + timedelta(hours=hours) for hours in range(4)]

# Six groups of postings, totalling 120 in Italy and 16 in France. Postings in group A have the ids A0, A1 and so on.
FIELDS = (
    "country",
    "city",
    "company",
    "is_junior",
    "is_remote",
    "salary_eur",
    "salary_is_predicted",
    "created",
    "contract_time",
    "description",
)
POSTING_GROUPS = {
    "A": (
        50,
        ["sql", "excel"],
        "it",
        "Roma",
        "Acme",
        True,
        False,
        30_000,
        False,
        JAN_10,
        "full_time",
        "sql dbt",
    ),
    "B": (60, [], "it", None, "", False, True, 50_000, True, FEB_6, None, ""),
    "C": (
        10,
        ["git"],
        "it",
        "Milano",
        None,
        True,
        False,
        20_000,
        None,
        FEB_7,
        "part_time",
        "x" * 500,
    ),
    "D": (
        1,
        ["sql", "sql"],
        "fr",
        "Roma",
        "Acme",
        False,
        False,
        1_000,
        False,
        JAN_31,
        None,
        "python",
    ),
    "E": (
        14,
        [],
        "fr",
        "Paris",
        "Zeta",
        False,
        True,
        40_000,
        False,
        MAR,
        None,
        "y" * 501,
    ),
    "F": (1, [], "fr", "Paris", "acme", True, False, math.nan, True, None, None, ""),
}


def ids(group):
    return [f"{group}{i}" for i in range(POSTING_GROUPS[group][0])]


def rows_for_group(group, *values):
    return [(posting_id, *values) for posting_id in ids(group)]


def build_sighting(query, page, pos, hour, posting_id, *area, **fields):
    metadata = {
        "file_name": f"it_{query}_p{page}.json",
        "pos": pos,
        "country": "it",
        "search_query": query,
    }
    return {
        **metadata,
        "fetched_at": HOURS[hour],
        "id": posting_id,
        "location": {"area": area},
        **fields,
    }


def pages(country, page_numbers, *values):
    return [
        (f"{country}_a_p{page}.json", country, "a", page, *values)
        for page in page_numbers
    ]


ACME = {"company": {"display_name": "Acme"}}
TABLES = {
    "jobs": build_job_rows(
        [
            {"id": job_id, **dict(zip(FIELDS, POSTING_GROUPS[group][2:]))}
            for group in POSTING_GROUPS
            for job_id in ids(group)
        ]
    ),
    "job_skills": [
        *(
            {"job_id": job_id, "skill": skill}
            for group in POSTING_GROUPS
            for job_id in ids(group)
            for skill in POSTING_GROUPS[group][1]
        ),
        {"job_id": None, "skill": "sql"},
        {"job_id": "gone", "skill": "sql"},
    ],
    "raw_postings": [
        *2
        * [
            build_sighting(
                "a",
                1,
                0,
                0,
                "A0",
                "Italia",
                "Lazio",
                "Roma",
                created="2026-01-10",
                description="sql dbt",
                contract_time="full_time",
                **ACME,
            )
        ],
        build_sighting("a", 1, 1, 0, None),
        build_sighting(
            "a", 2, 0, 1, "new", "Italia", " Lazio", title="One", salary_min=100
        ),
        build_sighting(
            "b", 1, 0, 2, "new", title="Two", salary_min=100, salary_max=math.nan
        ),
        build_sighting(
            "b",
            1,
            1,
            2,
            "D0",
            "Italia",
            "",
            "Roma",
            created="2026-01-31",
            description="python",
            **ACME,
        ),
        build_sighting("b", 3, 0, 3, "new", title="One", salary_min=100),
        build_sighting("b", 3, 1, 3, ""),
    ],
    "raw_pages": [
        {"file_name": name, "landed_at": NOON, "body": body}
        for name, body in {
            "it_a_p1.json": build_page_body([{"id": "1"}] * 49 + [{}], count=70),
            "it_a_p3.json": build_page_body([{"id": ""}], count=71),
            "de_a_p1.json": "{",
            "misnamed.json": "{}",
            "notes.txt": "",
        }.items()
    ],
    "search_phrases": [
        {"phrase_id": 5, "phrase": " A!"},
        {"phrase_id": 2, "phrase": "a"},
        {"phrase_id": 1, "phrase": "?"},
    ],
    "skill_terms": [{"term_id": 1, "skill": "sql", "term": "T-SQL"}],
}

EXPECTED = {
    "skill_demand_by_country": [
        ("fr", "sql", 2, 16, 12.5, 1),
        ("it", "excel", 50, 120, 41.7, 2),
        ("it", "sql", 50, 120, 41.7, 3),
        ("it", "git", 10, 120, 8.3, 4),
    ],
    "city_breakdown": [(None, 60, 100, 1), ("Roma", 50, 0, 2), ("Milano", 10, 0, 3)],
    "top_companies": [("", 60, 1), ("Acme", 50, 2)],
    "country_vs_overall": [
        ("it", 120, 88.2, 50, 44.9, 50, 54.4),
        ("fr", 16, 11.8, 6.3, 44.9, 87.5, 54.4),
    ],
    "predicted_salary_share": [("it", 120, 60, 50), ("fr", 16, 1, 6.3)],
    "junior_city_ranking": [
        ("it", "Roma", 1, 50, 50, 30_000, "excel"),
        ("it", "Milano", 2, 10, 10, 20_000, "git"),
        ("fr", "Paris", 1, 1, 0, None, None),
    ],
    "company_profiles": [
        ("Acme", 51, 2, 2, JAN_10, JAN_31, 98, 0, 30_000, "sql,excel"),
        ("", 60, 1, 0, FEB_6, FEB_6, 0, 100, 50_000, ""),
        ("Zeta", 14, 1, 1, MAR, MAR, 0, 100, 40_000, ""),
        ("acme", 1, 1, 1, None, None, 100, 0, None, ""),
    ],
    "junior_discount": [("it", 40_000, 30_000, 60, 25), ("fr", 40_000, None, 1, None)],
    "salary_estimate_gap": [
        ("it", 60, 50, 50_000, 30_000, 66.7),
        ("fr", 0, 15, None, 40_000, None),
    ],
    "salary_median_reliability": [
        ("it", 120, 100, 40_000, 30_000, 50_000),
        ("fr", 15, 93.8, 40_000, 40_000, 40_000),
    ],
    "salary_outliers": [("D0", "fr", 1_000, 40_000, "low")],
    "salary_percentile_rank": [
        *rows_for_group("A", "it", True, 30_000, 60, 10, 1),
        *rows_for_group("B", "it", False, 50_000, 60, 0, 1),
        *rows_for_group("C", "it", True, 20_000, 60, 0, 1 / 6),
        *rows_for_group("D", "fr", False, 1_000, 15, 0, 1 / 15),
        *rows_for_group("E", "fr", False, 40_000, 15, 1, 1),
    ],
    "rolling_salary_median": [
        ("it", JAN_10, 50, 50, 50, 30_000),
        ("it", FEB_6, 60, 110, 110, 50_000),
        ("it", FEB_7, 10, 70, 70, 50_000),
        ("fr", JAN_31, 1, 1, 1, 1_000),
        ("fr", MAR, 14, 14, 14, 40_000),
    ],
    "skill_premium_by_stratum": [
        ("sql", "it", True, 50, 10, 30_000, 20_000, 10_000),
        ("excel", "it", True, 50, 10, 30_000, 20_000, 10_000),
        ("sql", "fr", False, 1, 14, 1_000, 40_000, -39_000),
    ],
    "skill_premium": [
        ("excel", 50, 50, 30_000, 50_000, -20_000, 1),
        ("sql", 53, 51, 30_000, 50_000, -20_000, 2),
    ],
    "skill_coverage": [(136, 61, 44.9)],
    "segment_vs_rest_skills": [
        ("sql", 50, 1, 41.7, 6.3, 35.4),
        ("excel", 50, 0, 41.7, 0, 41.7),
        ("git", 10, 0, 8.3, 0, 8.3),
    ],
    "monthly_skill_trend": [
        ("it", JAN, "sql", 50, 50, 100, None),
        ("it", JAN, "excel", 50, 50, 100, None),
        ("it", JAN, "git", 0, 50, 0, None),
        ("it", FEB, "sql", 0, 70, 0, -100),
        ("it", FEB, "excel", 0, 70, 0, -100),
        ("it", FEB, "git", 10, 70, 14.3, 14.3),
        ("fr", JAN, "sql", 1, 1, 100, None),
        ("fr", MAR, "sql", 0, 14, 0, None),
    ],
    "skill_cooccurrence": [("excel", "sql", 50, 51, 50, 136 / 51, 30_000)],
    "frequent_skill_sets": [
        ("excel", 1, 50, False),
        ("sql", 1, 51, False),
        ("excel,sql", 2, 50, True),
    ],
    "dictionary_gap_terms": [("dbt", 50, 50, 136 / 61), ("x" * 500, 10, 10, 136 / 61)],
    "truncation_audit": [
        ("it", "short", 50, 41.7, 100, 100, 7),
        ("it", "empty", 60, 50, 0, 0, 0),
        ("it", "cut", 10, 8.3, 10, 100, 500),
        ("fr", "short", 1, 6.3, 1, 100, 6),
        ("fr", "long", 14, 87.5, 0, 0, 501),
        ("fr", "empty", 1, 6.3, 0, 0, 0),
    ],
    "skill_label_drift": [
        ("sql", 50, 1, 0, 98),
        ("excel", 0, 50, 0, 0),
        ("git", 0, 10, 0, 0),
        ("python", 0, 0, 1, 0),
    ],
    "search_yield": [("it", "a", 2, 3, 2, 1, 2), ("it", "b", 2, 4, 3, 2, 2)],
    "page_depth_yield": [
        ("it", 1, 2, 3, 75),
        ("it", 2, 1, 0, 75),
        ("it", 3, 1, 1, 100),
    ],
    "key_integrity_check": [
        ("raw_null_id", 1, False),
        ("raw_repeated_id", 3, False),
        ("jobs_null_id", 0, True),
        ("jobs_repeated_id", 0, True),
        ("skills_null_job_id", 1, False),
        ("skills_orphan", 1, False),
        ("skills_repeated_pair", 1, False),
    ],
    "duplicate_id_conflicts": [("new", 3, 2, "title")],
    "area_rollup": [
        ("it", 0, "", 4, 1, None),
        ("it", 1, "Italia", 3, 1, 75),
        ("it", 2, "Italia > Lazio", 2, 1, 66.7),
        ("it", 3, "Italia > Lazio > Roma", 1, 1, 50),
    ],
    "snapshot_diff": [
        ("A0", "same", "", 30_000, None),
        ("D0", "changed", "country", 1_000, None),
        ("new", "new", "", None, 100),
        ("", "new", "", None, None),
        *rows_for_group("A", "gone", "", 30_000, None)[1:],
        *rows_for_group("B", "gone", "", 50_000, None),
        *rows_for_group("C", "gone", "", 20_000, None),
        *rows_for_group("E", "gone", "", 40_000, None),
        *rows_for_group("F", "gone", "", None, None),
    ],
    "posting_history": [
        ("A0", 1, None, None, None, "full_time", HOURS[0], None, 1),
        ("D0", 1, None, None, None, None, HOURS[2], None, 1),
        ("new", 1, "One", 100, None, None, HOURS[1], HOURS[2], 1),
        ("new", 2, "Two", 100, None, None, HOURS[2], HOURS[3], 1),
        ("new", 3, "One", 100, None, None, HOURS[3], None, 1),
        ("", 1, None, None, None, None, HOURS[3], None, 1),
    ],
    "ingest_funnel": [(4, 1, 1, 2, 51, 1, 48, 49, 2, True)],
    "page_manifest": [
        row
        for country in ("it", "de", "nl", "fr", "es", "gb")
        for row in pages(country, range(1, 21), 2)
    ],
    "pending_pages": [
        *pages("it", [2]),
        *pages("de", range(2, 21)),
        *(
            row
            for country in ("nl", "fr", "es", "gb")
            for row in pages(country, range(1, 21))
        ),
    ],
    "page_audit": [("it", "a", 2, 0, 51, 71, 3), ("de", "a", 0, 1, 0, None, None)],
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return write_dataset(spark, tmp_path_factory.mktemp("market"), TABLES)


@pytest.fixture(scope="module")
def results(spark, market):
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda name=name: all_queries()[name].run(spark, market).toArrow()
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    result = results[name].result()
    expected = [
        dict(zip(result.column_names, row, strict=True)) for row in EXPECTED[name]
    ]
    assert_same_table(result, pa.Table.from_pylist(expected, result.schema))


def test_cube_contains_all_grouping_sets(spark, market):
    cube = all_queries()["dashboard_cube"].run(spark, market).collect()
    groupings = {row.grouped_by for row in cube}
    assert [
        sum(row.total_jobs for row in cube if row.grouped_by == grouping)
        for grouping in groupings
    ] == [136] * 16
    assert {
        tuple(row) for row in cube if row.grouped_by in ("all", "contract_time")
    } == {
        ("all", None, None, None, None, 136, 4, 61, 135, 40_000),
        ("contract_time", None, "full_time", None, None, 50, 1, 50, 50, 30_000),
        ("contract_time", None, "part_time", None, None, 10, 0, 10, 10, 20_000),
        ("contract_time", None, None, None, None, 76, 4, 1, 75, 50_000),
    }
