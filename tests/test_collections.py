"""Tests for processing a new collection: drift detection, place resolution, star schema loading and archiving."""

import math
from datetime import date
from unittest import mock

import pytest

from tests.builders import (
    build_job_skills_df,
    index_by_key,
    build_jobs_and_skills_dfs,
    build_jobs_df,
    build_postings_df,
    values,
)
from vacancylens.analytics.drift import collection_drift
from vacancylens.analytics.markets import resolve_posting_places
from vacancylens.plans.archive import PostingArchive
from vacancylens.plans.star_schema import ReferentialIntegrityError, StarSchema
from vacancylens.sources import files


def test_drift_is_max_distance_between_distributions(spark):
    baseline = [
        {"salary_mid": salary, "contract_time": "full_time"}
        for salary in (10, 20, 20_000, math.nan)
    ]
    incoming = [
        {"salary_mid": 20, "contract_time": "full_time"},
        {"salary_mid": 20_001, "contract_time": ""},
    ]
    incoming += [{"salary_mid": 20_002}, {"country": "fr"}]
    drift = index_by_key(
        collection_drift(
            build_jobs_df(spark, baseline), build_jobs_df(spark, incoming)
        ),
        "country",
        "measure",
    )
    assert len(drift) == 14
    assert drift["it", "salary_mid"][2:] == (3, 3, 0.666667)
    assert drift["it", "contract_time"][2:] == (4, 3, 0.666667)
    assert drift["it", "has_salary"][2:] == (4, 3, 0.25)
    assert drift["it", "description_length"][2:] == (4, 3, 0)
    assert (drift["fr", "salary_mid"][2:], drift["fr", "is_junior"][2:]) == (
        (0, 0, None),
        (0, 1, None),
    )


def test_ambiguous_city_resolves_to_place_with_most_postings(spark):
    areas = [
        ["Italia", "Umbria", "Roma", "EUR"],
        ["Italia", "Umbria", "Roma"],
        ["Italia", "Lazio", "Roma"],
    ]
    areas += [["Italia", "Como", "Como"]]
    postings_df = build_postings_df(
        spark,
        [{"id": str(n), "location": {"area": area}} for n, area in enumerate(areas)],
    )
    expected = {
        " Roma": ("town", "Umbria", "Roma", 2),
        "EUR": ("district", "Umbria", "Roma", 1),
        "Como": ("region", "Como", None, 2),
        "Italia": ("country", None, None, 1),
        "roma": ("unknown", None, None, 0),
        None: ("unknown", None, None, 0),
    }
    resolved = index_by_key(
        resolve_posting_places(
            build_jobs_df(spark, [{"city": city} for city in expected]), postings_df
        ),
        "city",
    )
    assert {city: row[3:] for city, row in resolved.items()} == expected


def test_surrogate_keys_are_stable_and_loads_are_idempotent(spark, tmp_path):
    def get_dimension_members():
        usage_df = star_schema.members().join(
            star_schema.key_usage(), ["dimension", "member_key"], "left"
        )
        return set(
            values(
                usage_df, "dimension", "name", "member_key", "first_load", "n_postings"
            )
        )

    star_schema = StarSchema(spark, tmp_path)
    star_schema.load(
        *build_jobs_and_skills_dfs(
            spark,
            [{"company": "Zeta", "skills": ["sql", "sql", "vba"]}, {"skills": ["sql"]}],
        ),
        1,
    )
    for _ in range(2):
        star_schema.load(
            *build_jobs_and_skills_dfs(spark, [{"company": "", "skills": ["git"]}]), 2
        )
        assert get_dimension_members() == {
            ("company", None, 1, 1, 1),
            ("company", "Zeta", 2, 1, None),
            ("company", "", 3, 2, 1),
            ("place", None, 1, 1, 2),
            ("skill", "sql", 1, 1, 1),
            ("skill", "vba", 2, 1, None),
            ("skill", "git", 3, 2, 1),
        }

    star_schema.dimensions["skill"].replace(
        star_schema.dimensions["skill"].read().filter("skill != 'git'")
    )
    with pytest.raises(ReferentialIntegrityError, match="skill has no member 3"):
        star_schema.check_keys()


@pytest.mark.parametrize("markers_before_the_stop", range(4))
def test_archive_interrupted_at_any_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, markers_before_the_stop
):
    cutoff_date = date(2026, 1, 1)
    archive = PostingArchive(spark, tmp_path)
    archive.live_jobs.replace(
        build_jobs_df(
            spark, [{"created": date(2025, 12, 31)}, {"created": cutoff_date}, {}]
        )
    )
    archive.live_skills.replace(
        build_job_skills_df(
            spark, [("0", "sql"), ("0", "sql"), ("1", "r"), ("1", "r"), (None, "r")]
        )
    )

    side_effects = [mock.DEFAULT] * markers_before_the_stop + [OSError("stopped")]
    with mock.patch.object(
        files, "touch", wraps=files.touch, side_effect=side_effects
    ), pytest.raises(OSError):
        archive.run(cutoff_date)
    assert {"1", "2"} <= set(values(archive.live_jobs.read(), "id"))

    archive.run(cutoff_date)
    archive.run(cutoff_date)
    assert set(map(tuple, archive.whereabouts().collect())) == {
        ("0", 0, 1, 0, 2, cutoff_date),
        ("1", 1, 0, 2, 0, None),
        ("2", 1, 0, 0, 0, None),
        (None, 0, 0, 1, 0, None),
    }
