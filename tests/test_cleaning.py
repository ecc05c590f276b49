"""Tests for the cleaning rules that transform raw postings into the jobs table."""

import math
from datetime import date, timedelta

import pytest

from tests.builders import NOON, index_by_key, build_postings_df, values
from vacancylens.operators import cleaning
from vacancylens.schemas import JOBS


def clean_field_values(spark, input_field, inputs, output_column):
    return values(
        cleaning.clean_sightings(
            build_postings_df(spark, [{input_field: value} for value in inputs])
        ),
        output_column,
    )


def test_city_uses_last_area_with_display_name_fallback(spark):
    cases = [
        (
            {"area": ["Italia", "Lazio", "\u00a0Roma Est\t\n"], "display_name": "x"},
            "Roma Est",
        ),
        ({"area": ["Italia"]}, "Italia"),
        ({"area": ["Italia", " "], "display_name": " Torino "}, "Torino"),
        ({"area": ["Italia", None], "display_name": "Torino"}, "Torino"),
        ({"area": [], "display_name": "\t"}, None),
        (None, None),
    ]
    assert clean_field_values(
        spark, "location", [location for location, _ in cases], "city"
    ) == [city for _, city in cases]


def test_salary_is_predicted_is_parsed_as_boolean(spark):
    expected = {
        "1": True,
        "2": True,
        "-1": True,
        "9" * 30: True,
        " TRUE ": True,
        "0": False,
        "-00": False,
        "false": False,
        "": None,
        "1.0": None,
        "yes": None,
        "t": None,
        "1\n": None,
        None: None,
    }
    assert clean_field_values(
        spark, "salary_is_predicted", expected, "salary_is_predicted"
    ) == list(expected.values())


def test_created_date_is_parsed_without_timezone_conversion(spark):
    day = date(2026, 6, 30)
    expected = {
        "2026-06-30T23:30:00Z": day,
        "2026-06-30T00:10:00+14:00": day,
        " 2026-06-30 ": day,
        "2026-06-30Tjunk": day,
        "2026-06-31": None,
        "2026-6-30": None,
        "2026-06-301": None,
        "0000-01-01": None,
        "30/06/2026": None,
        None: None,
    }
    assert clean_field_values(spark, "created", expected, "created") == list(
        expected.values()
    )


def test_salary_mid_is_mean_of_available_bounds(spark):
    cases = [
        (30, 41, 35.5),
        (30, None, 30),
        (math.nan, 9, 9),
        (0, 40, 20),
        (50, 10, 30),
        (math.inf, None, None),
    ]
    postings_df = build_postings_df(
        spark, [{"salary_min": low, "salary_max": high} for low, high, _ in cases]
    )
    assert values(cleaning.clean_sightings(postings_df), "salary_mid") == [
        mid for *_, mid in cases
    ]


def test_salary_is_converted_only_for_countries_with_exchange_rate(spark):
    postings_df = build_postings_df(
        spark,
        [{"country": country, "salary_min": 40_000} for country in ("gb", "GB", "ch")],
    )
    assert values(cleaning.clean_sightings(postings_df), "salary_eur") == pytest.approx(
        [46_800, 40_000, 40_000]
    )
    assert values(cleaning.clean_sightings(postings_df, {"ch": 1.5}), "salary_eur") == [
        40_000,
        40_000,
        60_000,
    ]


def test_junior_flag_requires_whole_word_match_in_title(spark):
    junior_titles = [
        "JUNIOR Analyst",
        "Entry-level Analyst",
        "Data Entry Clerk",
        "Analyst (stage)",
        "🚀intern",
    ]
    other_titles = [
        "Internship",
        "Praktikum",
        "junior_analyst",
        "Juniorán",
        "éjunior",
        "junior2",
        "𝐀junior",
        "",
        None,
    ]
    assert clean_field_values(
        spark, "title", junior_titles + other_titles, "is_junior"
    ) == [True] * len(junior_titles) + [False] * len(other_titles)
    assert clean_field_values(spark, "description", ["junior"], "is_junior") == [False]


def test_remote_flag_searches_full_description(spark):
    remote_texts = [
        "TÉLÉTRAVAIL",
        "télétravail",
        "teletravail",
        "no remote work",
        "Home Office",
        "word " * 20_000 + "hybrid",
    ]
    other_texts = [
        "remotely",
        "Homeoffice",
        "home  office",
        "home\u00a0office",
        "hybride",
        None,
    ]
    assert clean_field_values(
        spark, "description", remote_texts + other_texts, "is_remote"
    ) == [True] * len(remote_texts) + [False] * len(other_texts)


def test_dedup_keeps_entire_first_row_by_lexicographic_file_name(spark):
    postings_df = build_postings_df(
        spark,
        [
            {
                "id": "1",
                "file_name": "it_data_analyst_p2.json",
                "title": "page 2",
                "contract_time": "full_time",
            },
            {
                "id": "1",
                "file_name": "it_data_analyst_p10.json",
                "title": "page 10",
                "fetched_at": NOON + timedelta(9),
            },
            {"id": "01", "pos": 10, "title": "later"},
            {"id": "01", "pos": 9, "title": "earlier"},
            {"id": "", "title": None},
            {"id": None, "title": "no id"},
        ],
    )
    jobs_df = cleaning.clean_jobs(postings_df.union(postings_df).repartition(5))
    assert dict(jobs_df.dtypes) == JOBS and jobs_df.columns == list(JOBS)
    actual = {
        posting_id: (row.title, row.contract_time)
        for posting_id, row in index_by_key(jobs_df, "id").items()
    }
    assert actual == {"1": ("page 10", None), "01": ("earlier", None), "": ("", None)}


def test_clean_jobs_matches_dedup_then_clean_on_edge_case_rows(spark):
    populated = {
        "title": "Junior",
        "company": {"display_name": "Acme"},
        "location": {"area": ["UK", "Leeds"]},
        "country": "gb",
        "created": "2026-05-01T10:00:00Z",
        "description": "remote",
        "salary_min": 1.0,
        "salary_is_predicted": "1",
    }
    malformed = {
        "company": {"display_name": None},
        "location": {"area": [None], "display_name": " York "},
        "country": None,
        "created": "2026-02-30",
        "salary_min": float("nan"),
        "salary_max": 2.0,
        "salary_is_predicted": "maybe",
    }
    postings_df = build_postings_df(
        spark,
        [
            {"id": "bare"},
            {"id": "bare", **populated},
            {"id": "", **malformed},
            {"id": "", **populated},
            {"id": None, **populated},
            {"id": "full", **populated},
            {"id": "full", **malformed},
            {"id": "unplaced"},
            {"id": "unplaced", "pos": None, **populated},
        ],
    )
    jobs_by_id = index_by_key(
        cleaning.clean_jobs(postings_df.union(postings_df).repartition(5)), "id"
    )
    assert jobs_by_id == index_by_key(
        cleaning.clean_sightings(cleaning.dedup_keep_first(postings_df)).select(*JOBS),
        "id",
    )
    cities = {posting_id: job.city for posting_id, job in jobs_by_id.items()}
    assert cities == {"bare": None, "": "York", "full": "Leeds", "unplaced": "Leeds"}
    assert cleaning.clean_jobs(postings_df.limit(0)).isEmpty()
