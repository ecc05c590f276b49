"""End-to-end tests for the load step, the staged study pipeline and the CLI, from page files to the summary."""

import logging
from unittest import mock

import pytest

from tests.builders import build_page_body, build_postings_df, values, write_pages
from vacancylens import cli
from vacancylens.plans import exports, study
from vacancylens.plans.load import NoPostingsError, transform_pages_to_tables
from vacancylens.plans.reporting import read_summary
from vacancylens.plans.star_schema import StarSchema
from vacancylens.sources.warehouse import Warehouse

# The truncated and misnamed pages are synthetic test cases.
PAGES = {
    "gb_data_analyst_p10.json": build_page_body(
        [{"id": "1", "title": "Junior SQL Analyst", "salary_min": 40_000}, {}]
    ),
    "gb_data_analyst_p2.json": build_page_body([{"id": "1", "title": "Excel Analyst"}]),
    "it_data_analyst_p1.json": build_page_body(
        [
            {"id": str(n), "description": "SQL,\nPython", "location": "Roma"}
            for n in range(2, 7)
        ]
    ),
    "it_data_analyst_p2.json": '{"results": [{"id": "cut off',
    "it_data_analyst_p3.json": "",
    "notes.json": build_page_body([{"id": "misnamed"}]),
}
EXPECTED_SUMMARY = [
    ("country", "GB", 1, 1, None, 46_800, None),
    ("country", "IT", 2, 5, None, None, None),
    ("kpi", "total_postings", 1, 6, None, None, None),
    ("kpi", "salary_share", 2, None, 1 / 6, None, None),
    ("kpi", "median_gb", 3, None, None, 46_800, None),
    ("kpi", "median_fr", 4, None, None, None, None),
    ("kpi", "top_skill", 5, None, None, None, "sql"),
    ("skill", "sql", 1, 6, None, None, None),
    ("skill", "python", 2, 5, None, None, None),
]


@pytest.fixture
def pages(tmp_path):
    return write_pages(tmp_path / "pages", PAGES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def collect_summary(warehouse):
    return read_summary(warehouse).orderBy("section", "sort_pos").collect()


def test_load_skips_bad_files_warns_on_low_coverage_and_is_idempotent(
    spark, pages, warehouse, caplog
):
    with caplog.at_level(logging.WARNING, "vacancylens"):
        transform_pages_to_tables(pages, warehouse)
        report = transform_pages_to_tables(pages, warehouse)
    assert values(report, "total_jobs", "top_skills", "passed") == [
        (6, "sql:6,python:5", False)
    ]
    assert (
        "16.7% of postings have a salary" in caplog.text
        and "notes.json (bad_name)" in caplog.text
    )
    assert dict(warehouse.load("skipped_files").collect()) == {
        "it_data_analyst_p2.json": "corrupt",
        "it_data_analyst_p3.json": "corrupt",
        "notes.json": "bad_name",
    }
    for stored, exported in zip(
        warehouse.tables(), exports.read_clean_csv(spark, warehouse.path("processed"))
    ):
        assert sorted(exported.collect()) == sorted(stored.collect())


@pytest.mark.parametrize(
    "bodies",
    [None, {}, {"it_data_p1.json": build_page_body([]), "it_data_p2.json": "{"}],
)
def test_load_without_postings_raises_and_writes_nothing(warehouse, tmp_path, bodies):
    if bodies is not None:
        write_pages(tmp_path / "pages", bodies)
    with pytest.raises(NoPostingsError):
        study.refresh_market_study(tmp_path / "pages", warehouse)
    assert not (tmp_path / "warehouse").exists()


def test_study_resumes_after_stop_or_failure(pages, warehouse, tmp_path):
    assert study.refresh_market_study(pages, warehouse, stop_after="load") == ["load"]
    with mock.patch.object(
        exports, "export_skills_long", side_effect=OSError("disk full")
    ), pytest.raises(OSError):
        study.refresh_market_study(pages, warehouse)
    assert study.refresh_market_study(pages, warehouse) == ["extracts", "summary"]
    assert collect_summary(warehouse) == EXPECTED_SUMMARY
    assert len(list(tmp_path.glob("warehouse/reports/*"))) == 9
    assert len(list(tmp_path.glob("warehouse/extracts/*"))) == 3

    assert study.refresh_market_study(pages, warehouse, stop_after="load") == ["load"]
    assert study.refresh_market_study(pages, warehouse, stop_after="load") == []
    assert study.refresh_market_study(
        pages, warehouse, stop_after="load", resume=False
    ) == ["load"]


def test_study_restarts_when_input_folder_or_country_changes(
    pages, warehouse, tmp_path
):
    other = write_pages(
        tmp_path / "other",
        {"it_a:b_p1.json": build_page_body([{"id": "7"}]), "it_a_p1 12:30.json": "{}"},
    )
    study.refresh_market_study(pages, warehouse, stop_after="load")
    assert study.refresh_market_study(other, warehouse, stop_after="load") == ["load"]
    assert values(warehouse.table("jobs"), "id") == ["7"]
    assert warehouse.load("skipped_files").collect() == [
        ("it_a_p1 12:30.json", "bad_name")
    ]
    with mock.patch.object(study, "transform_pages_to_tables"):
        assert study.refresh_market_study(
            other, warehouse, "fr", stop_after="load"
        ) == ["load"]
        assert study.refresh_market_study(pages, warehouse, stop_after="load") == [
            "load"
        ]


def test_cli_runs_study_stages_individually(pages, warehouse, capsys):
    assert cli.main(["load", pages, warehouse.folder]) == 0
    for command in ("reports", "extracts", "summary"):
        assert cli.main([command, warehouse.folder]) == 0
    assert "pct_remote_italy" in capsys.readouterr().out
    assert cli.main(["query", "kpi_country_medians", warehouse.path("tables")]) == 0
    assert "46800" in capsys.readouterr().out
    assert collect_summary(warehouse) == EXPECTED_SUMMARY


def test_refresh_command_fails_without_input(warehouse, tmp_path):
    assert cli.main(["refresh", str(tmp_path / "nothing"), warehouse.folder]) == 1


def test_collect_and_ingest_commands(spark, pages, tmp_path):
    landing = str(tmp_path / "landing")
    target = str(tmp_path / "ingested")
    assert cli.main(["collect", landing, "--mirror", pages]) == 0
    assert cli.main(["ingest", landing, target]) == 0
    assert sorted(values(spark.read.parquet(f"{target}/table"), "id")) == list("23456")


def test_cli_validates_and_merges_batches_and_alerts_on_high_salaries(
    spark, pages, warehouse, tmp_path, capsys
):
    first_batch, second_batch, store = (
        str(tmp_path / name) for name in ("first", "second", "store")
    )
    high_salary_posting = {
        "id": "9",
        "country": "gb",
        "salary_min": 90_000,
        "salary_is_predicted": "0",
    }
    build_postings_df(
        spark, [{"id": "1", "title": "Excel"}, high_salary_posting]
    ).write.parquet(second_batch)

    assert cli.main(["ingest", pages, first_batch]) == 0
    assert cli.main(["validate", f"{first_batch}/table", warehouse.folder]) == 0
    assert values(warehouse.load("quarantine"), "reasons") == ["missing_id"]

    assert (
        cli.main(
            ["merge", f"{first_batch}/table", store, "--warehouse", warehouse.folder]
        )
        == 0
    )
    assert (
        cli.main(["alerts", second_batch, warehouse.folder, str(tmp_path / "alerts")])
        == 0
    )
    assert "90000.0" in capsys.readouterr().out

    assert (
        cli.main(["merge", second_batch, store, "--warehouse", warehouse.folder]) == 0
    )
    jobs, job_skills = warehouse.tables()
    assert sorted(values(jobs, "id")) == list("1234569")
    assert values(job_skills.filter("job_id = '1'"), "skill") == ["excel"]

    assert cli.main(["drift", second_batch, warehouse.folder]) == 0
    assert "description_length" in capsys.readouterr().out
    assert (
        cli.main(["archive", store, "--before", "2026-01-01"])
        == cli.main(["compact", store])
        == 0
    )
    assert (tmp_path / "store/jobs_versions/0000000001-snapshot").exists()
    assert (
        cli.main(["star", warehouse.folder, str(tmp_path / "star"), "--load", "1"]) == 0
    )
    assert StarSchema(spark, tmp_path / "star").facts.read().count() == 7


def test_update_command_prints_live_table(spark, tmp_path, capsys):
    build_postings_df(spark, [{"id": "1", "title": "Remote"}]).write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        cli.main(
            [
                "update",
                str(tmp_path / "inbox"),
                str(tmp_path / "live"),
                "--table",
                "country-overview",
            ]
        )
        == 0
    )
    assert "100.0" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "country_overview: Postings per country" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "country_overview", data_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert sum(values(spark.read.parquet(str(tmp_path / "out")), "total_jobs")) == 4_000
