"""Test that merges, reloads and validation are idempotent and avoid unnecessary writes."""

from tests.builders import build_job_skills_df, build_jobs_df, build_postings_df, values
from vacancylens.plans import maintenance
from vacancylens.plans.validation import validate_postings
from vacancylens.sources.warehouse import Warehouse


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    target = maintenance.versioned_jobs(spark, tmp_path)
    target.replace(
        build_jobs_df(
            spark, [{"id": "1", "city": "Roma"}, {"id": "01", "city": "Roma"}]
        )
    )
    incoming_df = build_jobs_df(spark, [{"id": "1", "country": "fr"}, {"id": ""}])

    merged_df = maintenance.upsert_jobs(target, incoming_df)
    assert sorted(values(merged_df, "id", "country", "city", "action")) == [
        ("", "it", None, "inserted"),
        ("01", "it", "Roma", "kept"),
        ("1", "fr", None, "updated"),
    ]
    first_run_rows = sorted(target.read().collect())
    maintenance.upsert_jobs(target, incoming_df)
    assert sorted(target.read().collect()) == first_run_rows


def test_bridge_merge_removes_stale_skills_orphans_and_duplicates(spark, tmp_path):
    existing_rows = [
        ("seen", "sql"),
        ("seen", "sas"),
        ("emptied", "git"),
        ("unseen", "dax"),
        ("unseen", "dax"),
    ]
    existing_rows += [("orphan", "r"), (None, "r")]
    target = maintenance.versioned_bridge(spark, tmp_path)
    target.replace(build_job_skills_df(spark, existing_rows))
    jobs_df = build_jobs_df(
        spark, [{"id": job_id} for job_id in ("seen", "emptied", "unseen")]
    )
    postings_df = build_postings_df(
        spark,
        [
            {"id": "seen", "title": "SQL, Excel"},
            {"id": "emptied"},
            {"id": "new", "title": "AWS"},
        ],
    )
    expected = [("new", "aws"), ("seen", "excel"), ("seen", "sql"), ("unseen", "dax")]

    actions_df = maintenance.merge_job_skills(target, jobs_df, postings_df)
    assert dict(actions_df.groupBy("action").count().collect()) == {
        "inserted": 2,
        "kept": 2,
        "deleted": 3,
    }
    assert sorted(target.read().collect()) == expected

    assert set(
        values(maintenance.merge_job_skills(target, jobs_df, postings_df), "action")
    ) == {"kept"}
    assert sorted(target.read().collect()) == expected
    assert max(values(target.read_with_versions(), "written_by")) == 1


def test_reload_overwrites_only_one_country_partition_even_with_empty_input(
    spark, tmp_path
):
    def get_fr_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("*/country=fr/*")
        }

    target = maintenance.jobs_by_country(spark, tmp_path)
    target.replace(
        build_jobs_df(spark, [{"id": "stale"}, {"id": "french", "country": "fr"}])
    )
    original_mtimes = get_fr_partition_mtimes()
    incoming_df = build_jobs_df(
        spark, [{"id": "fresh"}, {"id": "french"}, {"id": "german", "country": "de"}]
    )
    for _ in range(2):
        maintenance.reload_country(target, incoming_df, "it")
        assert sorted(values(target.read(), "id", "country")) == [
            ("french", "fr"),
            ("fresh", "it"),
        ]

    maintenance.reload_country(target, build_jobs_df(spark, []), "it")
    assert values(target.read(), "id") == ["french"]
    assert original_mtimes and get_fr_partition_mtimes() == original_mtimes


def test_validation_stores_each_record_exactly_once(spark, tmp_path):
    postings_df = build_postings_df(
        spark,
        [
            {
                "id": "1",
                "created": "2026-05-04T23:59:00Z",
                "salary_min": float("nan"),
                "location": {"area": ["UK", None]},
            },
            {
                "id": "",
                "created": "2026-05-05",
                "salary_is_predicted": "maybe",
                "salary_min": 5,
                "salary_max": 0,
            },
        ],
    )
    for _ in range(2):
        valid_df, quarantine_df = validate_postings(
            postings_df.union(postings_df), Warehouse(spark, tmp_path)
        )
        assert repr(valid_df.collect()) == repr(postings_df.take(1))
        assert values(quarantine_df, "salary_is_predicted", "reasons") == [
            ("maybe", "missing_id,future_created,bad_flag,bad_salary,swapped_salary")
        ]
