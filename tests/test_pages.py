"""Tests for classifying page files and unnesting their postings. The malformed pages are synthetic."""

import pytest
from pyarrow import fs

from tests.builders import (
    index_by_key,
    build_page_body,
    build_pages_df,
    values,
    write_pages,
)
from vacancylens.analytics.quality import page_schema_drift
from vacancylens.operators.pages import (
    explode_results,
    parse_pages,
    triage_pages,
    unnest_postings,
)
from vacancylens.session import ALLOW_DUPLICATE_JSON_KEYS
from vacancylens.sources.landing import scan_raw_pages
from vacancylens.sources.page_store import PageStore


def parse_page_postings(spark, body):
    pages_df = parse_pages(build_pages_df(spark, {"it_data_p1.json": body}))
    return unnest_postings(explode_results(pages_df)).orderBy("pos").collect()


def test_status_and_lineage_are_derived_from_file_name(spark):
    expected = {
        "nl_business_analyst_p12.json": ("ok", "nl", "business analyst", 12),
        "gb_analyst_p3_p007.json": ("ok", "gb", "analyst p3", 7),
        "gb_Données & co_p99999999999.json": ("ok", "gb", "Données & co", None),
        "GB_data_p1.json": ("bad_name", None, None, None),
        "gb_p1.json": ("bad_name", None, None, None),
        "gb_data_p١.json": ("bad_name", None, None, None),
        "gb_data_p1.json.tmp": ("ignored", None, None, None),
        "gb_data_p1.json\n": ("ignored", None, None, None),
    }
    triage = index_by_key(
        triage_pages(parse_pages(build_pages_df(spark, dict.fromkeys(expected, "{}")))),
        "file_name",
    )
    assert {name: row[1:5] for name, row in triage.items()} == expected


def test_page_must_be_single_valid_json_object(spark):
    valid = {
        " {}\n": 0,
        '{"results": null}': 0,
        '{"results": {"id": 1}}': 0,
        '{"results": "[1]"}': 0,
        '{"results": [1, null, {}]}': 3,
        '{"results": [], "results": [{}]}': 1,
    }
    corrupt = [
        "",
        " ",
        "<html></html>",
        '{"results": [',
        "[]",
        "[{}]",
        "null",
        "7",
        '"{}"',
        "{} {}",
        "{} x",
        "{}]",
        "{},1",
        "{},1]",
        "{'results': []}",
        '{"count": NaN}',
        '{"count": 01}',
        '{"results": [],}',
        '{"a": "line\nbreak"}',
        "\ufeff{}",
    ]
    bodies = {
        f"it_data_p{page}.json": body for page, body in enumerate([*valid, *corrupt])
    }
    triage_df = triage_pages(parse_pages(build_pages_df(spark, bodies))).orderBy("page")
    expected = [("ok", n_results) for n_results in valid.values()] + [
        ("corrupt", None)
    ] * len(corrupt)
    assert values(triage_df, "status", "n_results") == expected


def test_type_mismatch_does_not_affect_other_values(spark):
    results = [
        {
            "id": 17,
            "title": {"a": [1, 2]},
            "salary_is_predicted": True,
            "location": "Roma",
            "company": ["Acme"],
        },
        "not a posting",
        {
            "id": "007",
            "salary_min": "30000",
            "salary_max": 4.5e4,
            "location": {"area": "Roma", "display_name": " RM "},
        },
        {
            "ID": "other case",
            "salary_min": True,
            "location": {"area": ["Italia", 5]},
            "company": {"display_name": "é"},
        },
    ]
    first, second, third, fourth = parse_page_postings(spark, build_page_body(results))
    assert (first.id, first.title, first.salary_is_predicted) == (
        "17",
        '{"a":[1,2]}',
        "true",
    )
    assert (first.location_name, first.company_name) == (None, None)
    assert second[:4] == ("it_data_p1.json", 1, "it", "data") and set(second[4:]) == {
        None
    }
    assert (third.id, third.salary_min, third.salary_max) == ("007", None, 45_000)
    assert (third.area_last, third.location_name) == (None, " RM ")
    assert (fourth.id, fourth.salary_min, fourth.area_last, fourth.company_name) == (
        None,
        None,
        "5",
        "é",
    )


def test_number_in_string_field_preserves_fractional_part(spark):
    location = {"area": [2.0], "display_name": 10**30}
    results = [
        {
            "id": 10.0,
            "title": 10.5,
            "created": 10,
            "salary_is_predicted": 1.0,
            "location": location,
        }
    ]
    (posting,) = parse_page_postings(spark, build_page_body(results))
    assert (
        posting.id,
        posting.title,
        posting.created,
        posting.salary_is_predicted,
    ) == ("10.0", "10.5", "10", "1.0")
    assert (posting.area_last, posting.location_name) == ("2.0", str(10**30))


def test_respects_session_config_disallowing_duplicate_json_keys(spark, configure):
    configure({ALLOW_DUPLICATE_JSON_KEYS: "false"})
    assert parse_page_postings(spark, '{"results": [{"id": "1", "id": "2"}]}') == []
    assert spark.conf.get(ALLOW_DUPLICATE_JSON_KEYS) == "false"


def test_decodes_escapes_and_keeps_last_duplicate_key(spark):
    (posting,) = parse_page_postings(
        spark, r'{"results": [{"id": "1", "title": "\ud83d\ude80\t", "id": "2"}]}'
    )
    assert (posting.id, posting.title) == ("2", "🚀\t")


def test_schema_drift_counts_each_field_once_per_posting(spark):
    body = build_page_body(
        [{"a": {"b": 1, "c": {"d": 1}}, "a.b": 2.5}, {"a": None}, {"a": [{"e": 1}]}, 3]
    )
    drift_df = page_schema_drift(
        parse_pages(
            build_pages_df(spark, {"it_data_p1.json": body, "it_data_p2.json": body})
        )
    )
    assert sorted(values(drift_df, "field", "json_type", "n_postings", "n_files")) == [
        ("a", "array", 2, 2),
        ("a", "null", 2, 2),
        ("a", "object", 2, 2),
        ("a.b", "number", 2, 2),
        ("a.c", "object", 2, 2),
    ]


def test_directory_scan_includes_every_file(spark, tmp_path):
    bodies = {
        "it_a b+%20[é]_p1.json": '{"results": [{}]}\r\n',
        "it_empty_p1.json": "",
        "it_latin_p1.json": '{"title": "é"}'.encode("latin-1"),
        "_hidden_p1.json": "{}",
        ".notes": "x",
        "backup 12:30.gz": "not compressed",
        "it_a_p1 12:30.json": "{}",
        "it_a:b_p1.json": "{}",
    }
    pages_df = parse_pages(
        scan_raw_pages(spark, write_pages(tmp_path / "landing 100%", bodies))
    )
    statuses = {
        name: row.status
        for name, row in index_by_key(triage_pages(pages_df), "file_name").items()
    }
    assert statuses == dict(
        zip(
            bodies,
            [
                "ok",
                "corrupt",
                "corrupt",
                "bad_name",
                "ignored",
                "ignored",
                "bad_name",
                "ok",
            ],
        )
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_nested_and_flat_directories_yield_same_rows(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        # Simulate an object store with a file system other than LocalFileSystem.
        remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            PageStore,
            "_location",
            property(lambda self: (remote_fs, self.uri.rpartition("/")[2])),
        )
    bodies = {
        "it_a_p1.json": "{}",
        "it_a_p2.json": "",
        "notes": "x",
        "fr_a_p1.json": "[]",
    }
    write_pages(tmp_path / "flat", bodies)
    for subdir, name in zip(["", "it", "it/2026/07", "fr"], bodies):
        write_pages(tmp_path / "nested" / subdir, {name: bodies[name]})
    write_pages(tmp_path / "nested" / ".trash", {"it_a_p9.json": "{}"})

    for directory in ("flat", "nested"):
        assert sorted(
            values(scan_raw_pages(spark, tmp_path / directory), "file_name", "body")
        ) == [
            ("fr_a_p1.json", "[]"),
            ("it_a_p1.json", "{}"),
            ("it_a_p2.json", None),
            ("notes", None),
        ]
