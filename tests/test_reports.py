"""Tests for report edge cases, using inputs small enough to verify by hand."""

import logging
from datetime import date

from tests.builders import (
    build_job_skills_df,
    index_by_key,
    build_jobs_and_skills_dfs,
    build_jobs_df,
    table,
    values,
)
from vacancylens.analytics import history, premium, quality, reports, salaries
from vacancylens.plans.load import emit_sanity_report
from vacancylens.schemas import FX_RATES


def test_country_overview_rounds_percentages_half_up(spark):
    jobs_df = build_jobs_df(
        spark,
        [
            {"is_junior": True, "salary_eur": 0},
            *[{}] * 15,
            {"country": "de"},
            {"country": "at"},
        ],
    )
    assert reports.country_overview(jobs_df).collect() == [
        ("it", 16, 6.3, 0.0, 6.3, 1),
        ("at", 1, 0.0, 0.0, 0.0, 2),
        ("de", 1, 0.0, 0.0, 0.0, 3),
    ]


def test_salary_with_null_predicted_flag_is_not_employer_stated(spark):
    jobs_df = build_jobs_df(
        spark, [{"salary_eur": 10}, {"salary_eur": 11}, {}, {"country": "at"}]
    )
    assert salaries.salary_medians(jobs_df).collect() == [
        ("it", 11, None, None, 2, 0, 1),
        ("at", None, None, None, 0, 0, 2),
    ]


def test_premium_subtracts_before_rounding_and_requires_salaries_in_both_groups(spark):
    jobs_df, job_skills_df = build_jobs_and_skills_dfs(
        spark,
        [
            {"salary_eur": 10.4, "skills": ["sql", "everywhere", "all salaried"]},
            {"salary_eur": 5.6, "skills": ["everywhere", "all salaried"]},
            {"skills": ["everywhere"]},
        ],
    )
    assert premium.skill_premium(jobs_df, job_skills_df, min_postings=1).collect() == [
        ("sql", 1, 1, 10, 6, 5, 1),
        ("all salaried", 2, 2, 8, None, None, 2),
    ]


def test_premium_threshold_counts_distinct_pairs_including_orphan_and_null_ids(spark):
    pairs = [(str(n), skill) for n in range(48) for skill in ("kept", "one short")]
    pairs += [
        ("orphan", "kept"),
        (None, "kept"),
        (None, "one short"),
        (None, "one short"),
        ("0", "one short"),
    ]
    report_df = premium.skill_premium(
        build_jobs_df(spark, [{"salary_eur": 1}] * 60),
        build_job_skills_df(spark, pairs),
    )
    assert values(report_df, "skill", "n_postings_with_skill", "n_with_salary") == [
        ("kept", 50, 48)
    ]


def test_tied_skills_do_not_dominate_each_other(spark):
    schema = {
        "skill": "string",
        "n_postings_with_skill": "bigint",
        "diff_eur": "bigint",
        "n_with_salary": "bigint",
    }
    rows = [("a", 90, 5), ("twin", 90, 5), ("b", 90, 4), ("c", 50, 9), ("d", 99, 0)]
    rows += [("english", 999, 99), ("e", 70, None)]
    ranked_df = premium.skill_recommendation(
        table(spark, schema, [dict(zip(schema, row)) for row in rows])
    )
    assert sorted(
        values(
            ranked_df,
            "skill",
            "demand_rank",
            "premium_rank",
            "beaten_by",
            "recommended",
        )
    ) == [
        ("a", 2, 2, 0, True),
        ("b", 2, 4, 2, False),
        ("c", 5, 1, 0, True),
        ("d", 1, 5, 0, False),
        ("twin", 2, 2, 0, True),
    ]


def test_contract_share_excludes_null_contract_types(spark):
    jobs_df = build_jobs_df(
        spark,
        [
            {"contract_time": kind}
            for kind in ["full_time"] * 3 + ["part_time"] + [None] * 6
        ],
    )
    assert values(reports.contract_share(jobs_df), "pct_within_country") == [75.0, 25.0]


def test_single_country_reports_accept_any_country(spark):
    rows = [{"country": "fr", "is_remote": True, "skills": ["sql"]}, {"country": "fr"}]
    jobs_df, job_skills_df = build_jobs_and_skills_dfs(spark, rows)
    assert values(reports.segment_remote_share(jobs_df, "fr"), "pct_remote_france") == [
        50.0
    ]
    assert values(
        reports.segment_skill_demand(jobs_df, job_skills_df, "fr"), "pct_of_fr_postings"
    ) == [50.0]
    assert values(reports.segment_remote_share(jobs_df), "pct_remote_italy") == [None]


def test_salary_coverage_check_uses_unrounded_percentage(spark):
    def check_coverage(n_with_salary, n_jobs):
        jobs_df = build_jobs_df(
            spark, [{"salary_eur": 1}] * n_with_salary + [{}] * (n_jobs - n_with_salary)
        )
        return values(quality.check_salary_coverage(jobs_df), "pct_salary", "passed")

    assert check_coverage(1, 5) == [(20.0, True)]
    assert check_coverage(100, 501) == [(20.0, False)]


def test_failed_quality_check_logs_warning_without_raising(spark, caplog):
    with caplog.at_level(logging.WARNING, "vacancylens"):
        report_df = emit_sanity_report(
            *build_jobs_and_skills_dfs(
                spark, [{"id": "1", "skills": ["sql"]}, {"id": "1"}]
            )
        )
    assert values(report_df, "top_skills", "n_duplicate_ids", "passed") == [
        ("sql:1", 1, False)
    ]
    assert "salary findings need at least 20%" in caplog.text


def test_repricing_uses_latest_valid_rate_as_of_posting_date(spark):
    entries = [(1, 5, 1.1), (3, 9, 1.3), (2, 9, 1.2), (4, 9, None), (5, 12, 0.0)]
    rates = [
        dict(zip(FX_RATES, (n, "gb", date(2026, 1, day), rate)))
        for n, day, rate in entries
    ]
    dates = [
        date(2026, 1, 4),
        date(2026, 1, 5),
        date(2026, 1, 8),
        date(2026, 1, 9),
        date(2030, 1, 1),
        None,
    ]
    jobs_df = build_jobs_df(
        spark, [{"country": "gb", "created": day, "salary_mid": 100} for day in dates]
    )
    repriced_df = salaries.reprice_at_dated_rates(
        jobs_df, table(spark, FX_RATES, rates)
    ).orderBy("id")
    assert values(repriced_df, "eur_rate") == [1.17, 1.1, 1.1, 1.3, 1.3, 1.17]


def test_gap_over_thirty_days_starts_new_repost_chain(spark, many_partitions):
    dates = [
        date(2026, 1, 1),
        date(2026, 1, 31),
        date(2026, 1, 31),
        date(2026, 3, 3),
        None,
    ]
    jobs_df = build_jobs_df(
        spark,
        [
            *[{"company": "Acme", "created": day} for day in dates],
            *[{"created": dates[0]}] * 2,
        ],
    )
    assert {
        posting_id: row[1:]
        for posting_id, row in index_by_key(
            history.repost_chains(jobs_df), "id"
        ).items()
    } == {
        "0": ("0", 0, 3, 0),
        "1": ("0", 1, 3, 30),
        "2": ("0", 2, 3, 30),
        "3": ("3", 0, 1, 0),
        "4": ("4", 0, 1, None),
        "5": ("5", 0, 1, 0),
        "6": ("6", 0, 1, 0),
    }
